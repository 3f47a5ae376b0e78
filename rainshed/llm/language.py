"""Language identification using prediction by partial matching (PPM): pick the language with the shortest code length.

Each language has a tree of byte contexts with escape method C and full exclusion (Moffat, "Implementing the PPM
Data Compression Scheme", 1990). The statistics are frozen after training, so the code length of a byte depends
only on the bytes just before it, and is computed once per distinct n-gram in a chunk of texts.

A tree node is an integer with nine bits per byte, each stored as its value plus one, the last byte in the lowest bits.
Shifting out the last byte gives the node's context, and masking off the first gives its suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from rainshed.llm.arrays import from_binary, concat_ranges, segment_sums
from rainshed.llm.batches import rebatch_by_bytes, text_bytes, with_measures
from rainshed.llm.staging import Workspace
from rainshed.operators.joins import join_lookup
from rainshed.parallel import spread

UNDETERMINED = "und"
_DIGIT_BITS = 9
_MAX_ORDER = 6
_CHUNK_BYTES, _WINDOW_BYTES = 2 << 20, 5 << 19


def _suffix_mask(num_bytes: int | np.ndarray) -> int | np.ndarray:
    """Return the bitmask that keeps the last ``num_bytes`` bytes of a node."""
    return (1 << _DIGIT_BITS * num_bytes) - 1


def _node_depths(nodes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_suffix_mask(np.arange(_MAX_ORDER + 1)), nodes)


def _iter_context_nodes(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a node for each byte, with up to ``order`` preceding bytes of the same text, and the text offsets.

    Nodes are yielded one window at a time to keep memory usage low for texts of any length.
    """
    data, offsets = from_binary(texts)
    prefix_lengths = np.minimum(np.diff(offsets), order)
    prefix_indices, depths = (
        concat_ranges(starts, prefix_lengths)
        for starts in (offsets[:-1], np.ones_like(prefix_lengths))
    )
    for start in range(0, len(data), _WINDOW_BYTES):
        stop = min(start + _WINDOW_BYTES, len(data))
        overlap = min(start, order)
        digits = data[start - overlap : stop].astype(np.int64) + 1
        nodes = digits.copy()
        for lag in range(1, order + 1):
            nodes[lag:] |= digits[:-lag] << _DIGIT_BITS * lag
        nodes = nodes[overlap:]
        in_window = (start <= prefix_indices) & (prefix_indices < stop)
        nodes[prefix_indices[in_window] - start] &= _suffix_mask(depths[in_window])
        yield nodes, offsets.clip(start, stop) - start


def _find_nodes(
    sorted_nodes: np.ndarray, query_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_nodes, query_nodes), len(sorted_nodes) - 1
    )
    return indices, sorted_nodes[indices] == query_nodes


@dataclass(frozen=True)
class ContextTree:
    """Frozen statistics for one language: the code length in bits of each seen byte and escape, per context."""

    order: int
    nodes: np.ndarray
    node_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, order: int, nodes: np.ndarray, counts: np.ndarray
    ) -> "ContextTree":
        """Build the tree from sorted nodes of all depths and their counts.

        After an escape, bytes seen in the longer context are excluded from the shorter one. That scales all of
        the shorter context's probabilities by the same factor, which is included in the escape's code length.
        """
        contexts, parents, num_successors = np.unique(
            nodes >> _DIGIT_BITS, return_inverse=True, return_counts=True
        )
        escapes = np.where(num_successors < 256, num_successors, 0)
        totals = np.bincount(parents, counts) + escapes

        # The empty context, which sorts first, escapes to an order -1 context where all 256 bytes have count 1.
        suffixes, _ = _find_nodes(nodes, nodes & _suffix_mask(_node_depths(nodes) - 1))
        excluded = np.bincount(parents, np.where(parents > 0, counts[suffixes], 1))
        backoff_indices, _ = _find_nodes(
            contexts, contexts[1:] & _suffix_mask(_node_depths(contexts[1:]) - 1)
        )
        backoff_totals = np.concatenate([[256], totals[backoff_indices]])

        can_escape = escapes > 0
        inverse_probs = (totals * (backoff_totals - excluded))[can_escape] / (
            escapes * backoff_totals
        )[can_escape]
        escape_bits = np.full(len(contexts), np.inf)
        escape_bits[can_escape] = np.log2(inverse_probs)
        return cls(
            order, nodes, np.log2(totals[parents] / counts), contexts, escape_bits
        )

    def code_lengths(self, nodes: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each node's last byte, escaping to shorter contexts until it is found."""
        bits = np.zeros(len(nodes))
        depths = _node_depths(nodes)
        for depth in range(self.order + 1, 0, -1):
            pending = np.flatnonzero(depths == depth)
            query_nodes = nodes[pending] & _suffix_mask(depth)
            indices, node_found = _find_nodes(self.nodes, query_nodes)
            bits[pending[node_found]] += self.node_bits[indices[node_found]]
            escaping = pending[~node_found]
            indices, context_found = _find_nodes(
                self.contexts, query_nodes[~node_found] >> _DIGIT_BITS
            )
            bits[escaping[context_found]] += self.escape_bits[indices[context_found]]
            depths[escaping] -= 1
        return bits + 8 * (depths == 0)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each full text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for nodes, offsets in _iter_context_nodes(texts, self.order):
            encoded = pa.array(nodes).dictionary_encode()
            distinct_nodes = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in enumerate(self.trees.values()):
                bits[:, column] += segment_sums(
                    tree.code_lengths(distinct_nodes)[indices], offsets
                )
        return bits

    def _verdicts(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_letter = pc.match_substring_regex(
            texts.cast(pa.binary()).view(pa.string()), r"\pL"
        )
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        labels = pa.array([*self.trees, UNDETERMINED])
        return {
            "lang_pred": labels.take(
                np.where(has_letter, bits.argmin(axis=1), len(self.trees))
            ),
            "score": has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~has_letter,
            ),
        }

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its posterior ``score`` under equal priors, and its ``bits_per_byte``.

        Each prediction depends only on the row's full text, so duplicate rows get the same result. Ties are broken
        by language name. Text that is null or has no letters is labelled ``und`` with score 0 and null bits, as is
        every text if the model has no languages.
        """
        if not self.trees:
            undetermined = documents.withColumns(
                {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
            )
            return undetermined.withColumn("bits_per_byte", lit(None).cast("double"))
        schema = "lang_pred string, score double, bits_per_byte double"
        return with_measures(documents, self._verdicts, schema, _CHUNK_BYTES)


def _sample_per_language(
    labelled: DataFrame, language_bytes: int, total_bytes: int, workspace: Workspace
) -> DataFrame:
    """Sample distinct full texts for each language, in hash order, until its byte budget is reached.

    A first pass finds a hash threshold per language that selects about twice the budget, so only those texts are
    shuffled. The minimum hash always qualifies, so every language gets at least one text.
    """
    texts = labelled.withColumns(
        {"draw": xxhash64("text") / 2.0**64 + 0.5, "bytes": octet_length("text")}
    )
    distinct_bytes = (approx_count_distinct("draw") * avg("bytes")).alias(
        "distinct_bytes"
    )
    language_stats = workspace.stage(
        texts.groupBy("lang").agg(distinct_bytes, F.min("draw").alias("least"))
    )
    budget = min(language_bytes, total_bytes / max(language_stats.count(), 1))

    thresholds = language_stats.select(
        "lang", greatest(2 * budget / col("distinct_bytes"), "least").alias("cut")
    )
    candidates = (
        join_lookup(texts, thresholds, ["lang"])
        .filter("draw <= cut")
        .dropDuplicates(["lang", "draw"])
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - col("bytes")
    return (
        candidates.withColumn("before", preceding_bytes)
        .filter(col("before") < budget)
        .select("lang", "text")
    )


def fit_language_model(
    documents: DataFrame,
    order: int = 3,
    language_bytes: int = 4 << 20,
    total_bytes: int = 64 << 20,
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on documents that have both ``text`` and ``lang``.

    Each language is trained on a deterministic sample of distinct texts, capped at the smaller of ``language_bytes``
    and an equal share of ``total_bytes``, plus the one text that crosses the limit. This also bounds the size of the
    trees, which every task holds in memory.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {_MAX_ORDER}.")

    def count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, _CHUNK_BYTES):
            for language in pc.unique(block["lang"]):
                language_texts = block["text"].filter(pc.equal(block["lang"], language))
                for nodes, _ in _iter_context_nodes(language_texts, order):
                    suffixes = (
                        nodes[nodes > _suffix_mask(depth)] & _suffix_mask(depth + 1)
                        for depth in range(order + 1)
                    )
                    for distinct_nodes, counts in map(np.unique_counts, suffixes):
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(language, len(distinct_nodes)),
                                "node": distinct_nodes,
                                "count": counts,
                            }
                        )

    labelled = documents.select(col("lang").cast("string"), text_bytes())
    labelled = labelled.filter("lang IS NOT NULL AND length(text) > 0")
    with Workspace(documents.sparkSession, "languages") as workspace:
        sample = spread(
            _sample_per_language(labelled, language_bytes, total_bytes, workspace),
            "text",
        )
        partial_counts = sample.mapInArrow(
            count_nodes, "lang string, node bigint, count bigint"
        )
        counts = (
            partial_counts.groupBy("lang", "node")
            .agg(F.sum("count").alias("count"))
            .toArrow()
            .sort_by("node")
        )

    trees = {}
    for language in sorted(pc.unique(counts["lang"]).to_pylist()):
        node_counts = counts.filter(pc.field("lang") == language)
        trees[language] = ContextTree.from_counts(
            order, node_counts["node"].to_numpy(), node_counts["count"].to_numpy()
        )
    return LanguageModel(order, trees)
