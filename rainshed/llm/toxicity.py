"""Score toxicity by matching a weighted lexicon against folded (normalized) text with an Aho-Corasick automaton.

A lexicon can be written by hand, or learned from labelled documents in any language.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    when,
)

from rainshed.llm.batches import CHUNK_BYTES, rebatch_by_bytes, with_measures
from rainshed.llm.folding import fold_text
from rainshed.llm.staging import Workspace
from rainshed.llm.words import Words

# Smoothing added to each text's word count, so that one ambiguous word does not dominate a short text's score.
_EXTRA_WORDS = 200
_STEM_LENGTHS = range(4, 9)
_MIN_SUPPORT = 3
# Stems also match words unseen in training, so they need a higher purity threshold than words.
_LEAST_WORD_PURITY, _LEAST_STEM_PURITY = 0.5, 0.9
_MIN_POSTERIOR = 0.1
# Cap on the prior odds that a word is toxic, which a small training vocabulary would otherwise inflate.
_MAX_PRIOR_ODDS = 0.002
_OCCURRENCE_TYPE = pa.struct(
    {
        "term": pa.string(),
        "left": pa.string(),
        "right": pa.string(),
        "toxic": pa.bool_(),
    }
)


def _fold_texts(texts: pa.Array) -> list[str]:
    return [fold_text(text.decode("utf-8", "replace")) for text in texts.to_pylist()]


class _Matcher:
    """Finds a lexicon's terms in folded text."""

    def __init__(self, terms: Mapping[str, float], exceptions: Collection[str]):
        self._automaton = ahocorasick.Automaton()
        # Entries that fold to the same pattern overwrite earlier ones: exceptions take priority, then higher weights.
        for entry, weight in [
            *sorted(terms.items(), key=itemgetter(1)),
            *dict.fromkeys(exceptions).items(),
        ]:
            pattern = fold_text(entry)[: -1 if entry.endswith("*") else None]
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight, entry))
        self._automaton.make_automaton()

    def matches(self, folded_text: str) -> Iterator[tuple[int, int, float | None, str]]:
        """Yield each match's start (at its leading space), end, weight (None for an exception) and entry."""
        raw_matches = self._automaton.iter(folded_text) if len(self._automaton) else ()
        return (
            (last + 1 - length, last + 1, weight, entry)
            for last, (length, weight, entry) in raw_matches
        )

    def hits(self, folded_text: str) -> Collection[tuple[float, str]]:
        """Return the highest-weighted ``(weight, term)`` starting at each word, ignoring matches inside exceptions."""
        hits, exception_end = {}, 0
        for start, end, weight, entry in sorted(
            self.matches(folded_text), key=lambda match: (match[0], -match[1])
        ):
            if weight is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                hits[start] = max((weight, entry), hits.get(start, (weight, entry)))
        return hits.values()

    def measure(self, folded_texts: list[str]) -> dict[str, pa.Array]:
        hits_per_text = [self.hits(text) for text in folded_texts]
        return {
            "n_words": pa.array([text.count(" ") - 1 for text in folded_texts]),
            "n_hits": pa.array(map(len, hits_per_text)),
            "hit_weight": pa.array(
                [sum((weight for weight, _ in hits), 0.0) for hits in hits_per_text]
            ),
            "terms": pa.array(
                [sorted({term for _, term in hits}) for hits in hits_per_text],
                pa.list_(pa.string()),
            ),
        }


_METRICS_SCHEMA = (
    "n_words bigint, n_hits bigint, hit_weight double, terms array<string>"
)


def _hit_density() -> Column:
    """Return the smoothed hit weight per thousand words."""
    return 1000 * col("hit_weight") / (col("n_words") + _EXTRA_WORDS)


@dataclass(frozen=True)
class Lexicon:
    """Positively weighted words or phrases, exception phrases that suppress them, and logistic score coefficients.

    Entries match whole words. An entry ending in ``*`` is a stem and matches any word with that prefix.
    """

    terms: Mapping[str, float]
    exceptions: Collection[str] = ()
    intercept: float = -4.0
    slope: float = 1.0

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``n_words`` (after folding), ``n_hits``, their ``hit_weight``, the distinct ``terms`` and a ``score``.

        The score is between 0 and 1 and increases with the text's hit weight per word. Texts without hits, including
        null and empty ones, get the minimum score. Rows are scored independently, so duplicates get the same score.
        """
        matcher = _Matcher(self.terms, self.exceptions)
        metrics = with_measures(
            documents,
            lambda texts: matcher.measure(_fold_texts(texts)),
            _METRICS_SCHEMA,
        )
        return metrics.withColumn(
            "score", 1 / (1 + exp(-self.intercept - self.slope * _hit_density()))
        )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count all documents (``uses``) and ``toxic`` documents that contain each ``term`` as a whole word."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 8 * CHUNK_BYTES):
            terms, row_indices, term_ids, _ = Words(batch["text"]).bag()
            toxic_term_ids = term_ids[
                batch["toxic"].to_numpy(zero_copy_only=False)[row_indices]
            ]
            counts = {
                "uses": np.bincount(term_ids),
                "toxic": np.bincount(toxic_term_ids, minlength=len(terms)),
            }
            yield pa.record_batch({"term": terms.cast(pa.string())} | counts)

    return _sum_by_term(
        examples.mapInArrow(count_terms, "term string, uses bigint, toxic bigint")
    )


def _sum_by_term(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum(col("toxic").cast("bigint")).alias("toxic")
    )


def _stem_counts(word_counts: DataFrame) -> DataFrame:
    exploded = word_counts.withColumn(
        "length", explode(lit(list(_STEM_LENGTHS)))
    ).filter("length <= length(term)")
    return _sum_by_term(
        exploded.withColumn("term", concat(F.left("term", "length"), lit("*")))
    )


def _select_toxic_terms(
    counts: DataFrame, base_rate: float, prior_odds: float, limit: int
) -> dict[str, float]:
    """Return the terms whose toxic rate is well above the base rate, with their weights.

    A term's weight is its purity (the fraction of its uses not explained by the base rate) times the posterior
    probability that it is toxic, computed from the prior odds and the likelihood ratio of its counts.
    """
    toxic = col("toxic")
    clean = col("uses") - col("toxic")
    rate = col("toxic") / col("uses")
    llr = toxic * log(rate / base_rate) + coalesce(
        clean * log((1 - rate) / (1 - base_rate)), lit(0)
    )
    purity = (rate - base_rate) / (1 - base_rate)
    posterior = 1 / (1 + exp(-llr) / prior_odds)
    min_purity = when(col("term").endswith("*"), _LEAST_STEM_PURITY).otherwise(
        _LEAST_WORD_PURITY
    )
    selected = counts.filter(
        (toxic >= _MIN_SUPPORT) & (purity >= min_purity) & (posterior >= _MIN_POSTERIOR)
    )
    return dict(
        selected.orderBy(llr.desc(), "term")
        .limit(limit)
        .select("term", purity * posterior)
        .collect()
    )


def _distinct_occurrences(examples: DataFrame, terms: Mapping[str, float]) -> DataFrame:
    """Return each match with its left and right bigrams, deduplicated per label so duplicate texts add no evidence."""
    matcher = _Matcher(terms, ())

    def iter_occurrences(text: str, is_toxic: bool) -> Iterator[tuple]:
        for start, _, _, term in matcher.matches(text):
            end = text.index(" ", start + 1)
            left = text[text.rfind(" ", 0, start) + 1 : end]
            right = text[start + 1 : text.find(" ", end + 1)]
            yield term, left.strip(), right, is_toxic

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, CHUNK_BYTES):
            matches = [
                match
                for row in batch.to_pylist()
                for match in iter_occurrences(row["text"], row["toxic"])
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(matches, _OCCURRENCE_TYPE))

    return examples.mapInArrow(
        extract_matches, "term string, left string, right string, toxic boolean"
    ).distinct()


def _find_exception_phrases(
    matches: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Return the bigrams around matched terms that have enough support and a toxic rate at or below the base rate."""
    phrases = _sum_by_term(
        matches.drop("term")
        .distinct()
        .selectExpr("explode(array(left, right)) AS term", "uses", "toxic")
    )
    is_benign = (col("uses") >= _MIN_SUPPORT) & (
        col("toxic") <= base_rate * col("uses")
    )
    benign_phrases = phrases.filter(col("term").contains(" ") & is_benign).orderBy(
        desc("uses"), "term"
    )
    return [phrase for (phrase,) in benign_phrases.select("term").take(limit)]


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit the intercept and slope by logistic regression on a histogram, weakly regularized toward current values."""
    matcher = _Matcher(lexicon.terms, lexicon.exceptions)
    metrics = with_measures(
        examples,
        lambda texts: matcher.measure(texts.cast(pa.string()).to_pylist()),
        _METRICS_SCHEMA,
    )
    histogram = metrics.groupBy(F.round(_hit_density(), 1)).agg(
        count("*"), count_if("toxic")
    )
    densities, doc_counts, toxic_counts = np.array(sorted(histogram.collect())).T
    design_matrix = np.column_stack([np.ones_like(densities), densities])
    coefs = np.zeros(2)
    prior_mean = np.array([lexicon.intercept, lexicon.slope])
    for _ in range(50):
        probs = (1 + np.tanh(design_matrix @ coefs / 2)) / 2
        hessian = (
            design_matrix.T * doc_counts * probs * (1 - probs)
        ) @ design_matrix + np.eye(2)
        coefs += np.linalg.solve(
            hessian,
            design_matrix.T @ (toxic_counts - doc_counts * probs) + prior_mean - coefs,
        )
    return replace(lexicon, intercept=float(coefs[0]), slope=float(coefs[1]))


def fit_lexicon(
    documents: DataFrame, expected_terms: int = 100, max_entries: int = 50_000
) -> Lexicon:
    """Learn words, stems, exception phrases and score coefficients from all rows whose ``toxic`` is 0 or 1.

    ``expected_terms`` is a rough estimate of the number of toxic words; it only matters for rare words. Every
    task holds the lexicon in memory, so it is limited to the ``max_entries`` terms with the highest likelihood ratio
    and at most as many exceptions. Rows with a null label are dropped, and duplicate texts add no evidence. The
    lexicon is empty unless both labels are present.
    """
    labelled = documents.filter("toxic IS NOT NULL").select(
        "text", col("toxic").cast("boolean")
    )
    with Workspace(documents.sparkSession, "lexicon") as workspace:
        examples = workspace.stage(
            with_measures(
                labelled, lambda texts: {"text": _fold_texts(texts)}, "text string"
            )
        )
        word_counts = workspace.stage(_word_counts(examples))
        frequent = workspace.stage(
            word_counts.union(_stem_counts(word_counts)).filter(
                col("uses") >= _MIN_SUPPORT
            )
        )
        [(num_toxic, num_uses)], num_terms = (
            word_counts.agg(F.sum("toxic"), F.sum("uses")).collect(),
            frequent.count(),
        )
        if not num_terms or num_toxic in (0, num_uses):
            return Lexicon({})
        base_rate = num_toxic / num_uses
        prior_odds = min(expected_terms / num_terms, _MAX_PRIOR_ODDS)

        candidates = _select_toxic_terms(frequent, base_rate, prior_odds, max_entries)
        matches = workspace.stage(
            _distinct_occurrences(examples, candidates)
        ).withColumn("uses", lit(1))
        confirmed = _select_toxic_terms(
            _sum_by_term(matches), base_rate, prior_odds, max_entries
        )
        terms = {
            term: min(weight, candidates[term]) for term, weight in confirmed.items()
        }
        return _calibrate_lexicon(
            Lexicon(terms, _find_exception_phrases(matches, base_rate, max_entries)),
            examples,
        )
