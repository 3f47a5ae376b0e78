"""Quality rules based on repetition coverage: the fraction of a text in duplicate word n-grams and lines.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.1.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rainshed.llm.arrays import (
    GOLDEN_GAMMA,
    argsort_hashes,
    mix64,
    segment_sums,
    to_binary,
)
from rainshed.llm.batches import with_measures
from rainshed.llm.words import Words

# Characters typical of markup, tables and menus.
_SYMBOLS = b"#*$%&|<>"
_BASE_WINDOW = 3
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to be kept. Coverage is a percentage of the characters in its words.

    N-gram coverage includes the first occurrence, so the thresholds allow for a short text
    whose heading is repeated as its last line.
    """

    min_words: int = 50
    max_repeat_words_percent: int = 50
    max_ngram_coverage: Mapping[int, int] = field(
        default_factory=lambda: {3: 50, 5: 45, 10: 40, 20: 35}
    )
    max_line_coverage: int = 25
    max_symbols_per_100_words: int = 20


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = argsort_hashes(values.view(np.int64))
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return is_duplicate


def _find_repeated_ngrams(words: Words, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n from 2 to ``max_n`` with the start indices of the n-grams that repeat within their text.

    The rolling hash is extended by one word for each n. A repeated n-gram must have a repeated prefix,
    so few candidates remain after the first pass.
    """
    word_hashes = words.hashes()
    text_indices = words.text_numbers()
    starts = np.arange(len(words))
    text_ends = words.bounds[text_indices + 1]
    hashes = mix64(word_hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA)
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        is_duplicate = _duplicate_mask(hashes)
        starts = starts[is_duplicate]
        hashes = hashes[is_duplicate]
        yield n, starts


def _coverage_mask(words: Words, starts: np.ndarray, n: int) -> np.ndarray:
    covered = np.zeros(len(words), bool)
    for offset in range(n):
        covered[starts + offset] = True
    return covered


def _count_duplicate_lines(
    words: Words, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the lines that contain a word and duplicate an earlier line, and their word characters."""
    line_bounds = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    word_bounds = np.searchsorted(words.starts, line_bounds)
    text_bounds = np.searchsorted(line_bounds, words.text_bounds)
    line_codes = (
        to_binary(words.data, line_bounds).dictionary_encode().indices.to_numpy()
    )
    text_indices = np.searchsorted(words.text_bounds, line_bounds[:-1], "right")
    is_duplicate = np.diff(word_bounds) > 0
    is_duplicate[np.unique(text_indices << 32 | line_codes, return_index=True)[1]] = (
        False
    )
    line_chars = segment_sums(word_lengths, word_bounds)
    return segment_sums(is_duplicate, text_bounds), segment_sums(
        line_chars * is_duplicate, text_bounds
    )


def measure_repetition(
    documents: DataFrame, ngram_lengths: tuple[int, ...]
) -> DataFrame:
    """Add repetition metrics computed over each full text. Characters are counted as code points within words.

    - ``n_words``, ``word_chars`` and ``n_symbols`` (occurrences of any of ``#*$%&|<>``).
    - ``n_dup_lines`` and ``dup_line_chars``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by repeated trigrams, including first occurrences.
    - ``dup_<n>gram_chars``: characters likewise covered by repeated n-grams, for each given length (at least 2).

    Lines are compared byte by byte and n-grams by 64-bit hash. All counts are 0 for a null or empty text.
    """
    if min(ngram_lengths, default=2) < 2:
        raise ValueError("N-grams must have at least two words.")

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words(texts)
        word_lengths = words.code_points()
        symbol_offsets = np.flatnonzero(
            reduce(np.logical_or, (words.data == symbol for symbol in _SYMBOLS))
        )
        counts = {
            "n_words": words.counts(),
            "word_chars": segment_sums(word_lengths, words.bounds),
            "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_bounds)),
        }
        counts["n_dup_lines"], counts["dup_line_chars"] = _count_duplicate_lines(
            words, word_lengths
        )
        for n, starts in _find_repeated_ngrams(
            words, max([_BASE_WINDOW, *ngram_lengths])
        ):
            if n == _BASE_WINDOW:
                counts["n_repeat_words"] = segment_sums(
                    _coverage_mask(words, starts, n), words.bounds
                )
            if n in ngram_lengths:
                counts[f"dup_{n}gram_chars"] = segment_sums(
                    word_lengths * _coverage_mask(words, starts, n), words.bounds
                )
        return counts

    metric_cols = [*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in ngram_lengths)]
    return with_measures(
        documents, compute_metrics, ", ".join(f"{name} bigint" for name in metric_cols)
    )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the metrics from ``measure_repetition`` and two quality flags.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many words in repeated
    trigrams. ``kept`` flags the remaining texts that meet all other thresholds. Each row is evaluated on its text
    alone, so duplicate rows get identical flags and other columns have no effect.
    """
    n_words = col("n_words")
    word_chars = col("word_chars")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_words_percent * n_words
    )
    within_limits = [
        *(
            100 * col(f"dup_{n}gram_chars") <= limit * word_chars
            for n, limit in rules.max_ngram_coverage.items()
        ),
        100 * col("dup_line_chars") <= rules.max_line_coverage * word_chars,
        100 * col("n_symbols") <= rules.max_symbols_per_100_words * n_words,
    ]
    metrics = measure_repetition(documents, tuple(rules.max_ngram_coverage))
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": reduce(and_, within_limits, ~base_failed)}
    )
