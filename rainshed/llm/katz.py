"""An n-gram language model with Katz backoff (Katz, "Estimation of Probabilities from Sparse Data", 1987).

    P(w | h) = discounted(count(h w)) / count(h)   if h w was seen,
               weight(h) * P(w | h[1:])            otherwise,

where the backoff weight ``weight(h)`` is the probability mass freed by discounting in h, divided by the mass that the
shorter context assigns to tokens never seen after h. Each context's probabilities therefore sum to one. The mass
freed from the unigrams is spread uniformly over V + 1 unknown words, where V is the vocabulary size.

Every n-gram is counted, with no frequency cutoff, and keyed by a 60-bit hash. Counts and weights are stored in
partitioned tables; only the few parameters in ``model.json`` are ever held on a single machine.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from rainshed.llm.arrays import segment_sums
from rainshed.llm.batches import iter_single_rows
from rainshed.llm.keyed_tables import LARGE_ROW_OPTIONS, LookupResults, KeyedTable
from rainshed.llm.ngrams import MAX_ORDER, NO_NGRAM, Ngrams, build_token_blocks
from rainshed.llm.staging import Workspace, create_output_folder, write_table
from rainshed.sources import storage
from rainshed.sources.scratch import materialize

BLOCK_BYTES = 6 << 20
# Standard Katz backoff does not discount large counts. Subtract this much so unseen tokens never get zero probability.
RESERVED_MASS = 0.01
SMOOTHING = 0.1
_BYTES_PER_KEY = 4
_MANIFEST = "model.json"
_TRAINING_SCORES = "training_scores"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def good_turing_counts(
    counts_of_counts: Mapping[int, int], discount_threshold: int
) -> list[float]:
    """Return the discounted counts for 0 to ``discount_threshold``, using Katz's form of Good-Turing discounting.

    If the counts of counts are too irregular to yield a ratio between 0 and 1, only ``RESERVED_MASS`` is subtracted.
    """
    n = [counts_of_counts.get(count, 0) for count in range(discount_threshold + 2)]
    correction = (discount_threshold + 1) * n[-1] / n[1] if n[1] else 1
    discounted = [0.0]
    for count in range(1, discount_threshold + 1):
        turing_ratio = (
            (count + 1) * n[count + 1] / (count * n[count]) if n[count] else 1
        )
        ratio = (turing_ratio - correction) / (1 - correction) if correction < 1 else 1
        discounted.append(count * ratio if 0 < ratio < 1 else count - RESERVED_MASS)
    return discounted


@dataclass(frozen=True)
class KatzModel:
    """A Katz model stored in a folder. ``discounted[n - 1][c]`` is the discounted count of an n-gram seen c times."""

    folder: str
    order: int
    partitions: int
    tokens: int
    vocabulary: int
    discounted: list[list[float]]
    unknown_probability: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a model written by ``fit_katz``. The folder may have been moved since it was written."""
        manifest = json.loads(storage.read_text(spark, storage.join(folder, _MANIFEST)))
        return cls(**manifest | {"folder": storage.qualify_path(spark, folder)})

    @property
    def counts(self) -> KeyedTable:
        return KeyedTable(storage.join(self.folder, "counts"), self.partitions)

    @property
    def weights(self) -> KeyedTable:
        # Bigram contexts are single words, and a block has far fewer distinct words than bigrams.
        return KeyedTable(
            storage.join(self.folder, "weights"),
            ceil(self.partitions / (4 if self.order == 2 else 1)),
        )

    def _seen_probabilities(self, counts: list[np.ndarray]) -> Iterator[np.ndarray]:
        """For each order, yield each token's discounted relative frequency in its context, or 0 if unseen there."""
        context_counts = np.float64(self.tokens)
        for ngram_counts, discounted in zip(counts, self.discounted, strict=True):
            discounts = np.append(
                np.arange(len(discounted)) - discounted, RESERVED_MASS
            )
            yield (
                ngram_counts - discounts.take(ngram_counts.astype(np.intp), mode="clip")
            ) / np.maximum(context_counts, 1)
            context_counts = np.roll(ngram_counts, 1)

    def _ask_counts(self, blocks: DataFrame, workspace: Workspace) -> LookupResults:
        return self.counts.look_up(
            blocks,
            lambda block, key_range: Ngrams(block, self.order).counted(key_range)[0],
            0,
            workspace,
        )

    def _ask_weights(self, blocks: DataFrame, workspace: Workspace) -> LookupResults:
        context_order = self.order - 1
        return self.weights.look_up(
            blocks,
            lambda block, key_range: Ngrams(block, context_order).counted(key_range)[0],
            1,
            workspace,
        )

    def _write_weights(self, blocks: DataFrame, stored_counts: LookupResults) -> None:
        """Compute and write the backoff weight of each context.

        Each occurrence of an n-gram with count c is weighted by 1/c, so the sums run over distinct successors.
        """

        def sum_context_mass(
            block: pa.RecordBatch, key_range: range
        ) -> tuple[np.ndarray, np.ndarray]:
            keys, indices = Ngrams(block, self.order).indexed()
            counts = list(map(stored_counts.to(block).take, indices))
            seen_probs = list(self._seen_probabilities(counts))
            freed_mass = 0
            covered_mass = 0
            for n in range(1, self.order):
                inverse_counts = (counts[n] > 0) / np.maximum(counts[n], 1)
                contexts = np.roll(indices[n - 1], 1)
                totals = np.maximum(np.roll(counts[n - 1], 1), 1)
                freed_mass += np.bincount(
                    contexts,
                    inverse_counts * (counts[n] / totals - seen_probs[n]),
                    len(keys),
                )
                covered_mass += np.bincount(
                    contexts, inverse_counts * seen_probs[n - 1], len(keys)
                )
            selected = np.flatnonzero(
                (covered_mass > 0) & (key_range[0] <= keys) & (keys <= key_range[-1])
            )
            return keys[selected], np.column_stack(
                [freed_mass[selected], covered_mass[selected]]
            )

        weight = col("freed") / greatest(1 - col("covered"), lit(np.finfo(float).eps))
        self.weights.write_sums(blocks, sum_context_mass, ["freed", "covered"], weight)

    def _evaluate(
        self,
        block: pa.RecordBatch,
        key_counts: np.ndarray,
        context_weights: np.ndarray | float,
        smoothing: float,
    ) -> dict:
        """Score a block with a vectorized backoff recursion, from the unknown word up to the longest context."""
        ngrams = Ngrams(block, self.order)
        keys, indices = ngrams.indexed()
        counts = list(map(key_counts.take, indices))
        weights = np.ones(len(keys))
        is_context = np.zeros(len(keys), bool)
        is_context[np.concatenate(indices[:-1])] = True
        weights[is_context] = context_weights

        probs = self.unknown_probability
        for n, seen_probs in enumerate(self._seen_probabilities(counts)):
            backoff_probs = np.roll(weights[indices[n - 1]], 1) * probs if n else probs
            probs = np.where(counts[n] > 0, seen_probs, backoff_probs)
        unigram_probs = (counts[0] + smoothing) / (
            self.tokens + smoothing * (self.vocabulary + 1)
        )
        return {
            "doc_id": block["doc_ids"].flatten(),
            "n_tokens": np.diff(ngrams.document_bounds),
            "n_known": segment_sums(counts[0] > 0, ngrams.document_bounds),
            "base_score": segment_sums(np.log10(unigram_probs), ngrams.document_bounds),
            "score": segment_sums(np.log10(probs), ngrams.document_bounds),
        }

    def _scores(
        self,
        blocks: DataFrame,
        counts: LookupResults,
        weights: LookupResults | None,
        smoothing: float,
    ) -> DataFrame:
        """Score staged blocks. Training blocks contain no unseen n-grams, so they do not need ``weights``."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_single_rows(batches):
                context_weights = weights.to(block) if weights else 1.0
                yield pa.record_batch(
                    self._evaluate(block, counts.to(block), context_weights, smoothing)
                )

        return blocks.mapInArrow(score_batches, _SCORE_SCHEMA)

    def score(
        self,
        documents: DataFrame,
        smoothing: float = SMOOTHING,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probability) for each row.

        ``base_score`` comes from a unigram model that adds ``smoothing`` to the count of each known token and of one
        unknown token. Null or empty text is scored as a single boundary token. Each row is scored on its own full
        text, even if its ``doc_id`` is null or duplicated, and other columns are dropped. An empty model scores 0.
        """
        with Workspace(documents.sparkSession, "scoring") as workspace:
            blocks = workspace.stage(
                build_token_blocks(documents, block_bytes), **LARGE_ROW_OPTIONS
            )
            counts = self._ask_counts(blocks, workspace)
            weights = self._ask_weights(blocks, workspace)
            return materialize(self._scores(blocks, counts, weights, smoothing))

    def training_scores(self, spark: SparkSession) -> DataFrame:
        """Read the default ``score`` output for the training rows. Requires a model fitted with ``keep_scores``."""
        return spark.read.schema(_SCORE_SCHEMA).parquet(
            storage.join(self.folder, _TRAINING_SCORES)
        )


def _build_model_from_counts(
    spark: SparkSession,
    folder: str,
    counts: KeyedTable,
    order: int,
    num_tokens: int,
    discount_threshold: int,
) -> KatzModel:
    """Build a model, deriving its discounts from the counts of counts. Only a few rows per order are collected."""
    group_cols = col("key").bitwiseAND(MAX_ORDER), least(
        col("value"), lit(discount_threshold + 2)
    ).cast("int")
    histogram = counts.rows(spark).groupBy(*group_cols).count().collect()
    counts_of_counts = [
        {count: freq for n, count, freq in histogram if n == length}
        for length in range(1, order + 1)
    ]
    discounted = [
        good_turing_counts(frequencies, discount_threshold)
        for frequencies in counts_of_counts
    ]

    discounts = {
        count: count - discounted_count
        for count, discounted_count in enumerate(discounted[0])
    }
    freed_mass = sum(
        freq * discounts.get(count, RESERVED_MASS)
        for count, freq in sorted(counts_of_counts[0].items())
    )
    vocab_size = sum(counts_of_counts[0].values())
    unknown_probability = (
        freed_mass / num_tokens / (vocab_size + 1) if num_tokens else 1.0
    )
    return KatzModel(
        folder,
        order,
        counts.partitions,
        num_tokens,
        vocab_size,
        discounted,
        unknown_probability,
    )


def fit_katz(
    documents: DataFrame,
    folder: str,
    order: int = 2,
    discount_threshold: int = 5,
    block_bytes: int = BLOCK_BYTES,
    *,
    keep_scores: bool = False,
) -> KatzModel:
    """Count n-grams up to ``order`` in all rows, including duplicates, and write a model to a new or empty folder.

    Counts up to ``discount_threshold`` are discounted. Null or empty text adds one boundary token. Each task holds
    one block of whole documents, or one table partition of similar size.

    Fitting looks up the count of every n-gram in every row, which is most of the work of scoring. With
    ``keep_scores`` the rows are also scored, without an extra shuffle; see :meth:`KatzModel.training_scores`.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 2 and {MAX_ORDER}.")
    spark = documents.sparkSession
    folder = create_output_folder(spark, folder)

    def count_ngrams(
        block: pa.RecordBatch, key_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = Ngrams(block, order).counted(key_range)
        return keys[keys != NO_NGRAM], counts[keys != NO_NGRAM, None]

    with Workspace(spark, "counting") as workspace:
        blocks = workspace.stage(
            build_token_blocks(documents, block_bytes), **LARGE_ROW_OPTIONS
        )
        [(num_tokens,)] = blocks.agg(F.sum("tokens")).fillna(0).collect()
        num_partitions = max(
            1, ceil(num_tokens * (order - 1) * _BYTES_PER_KEY / block_bytes)
        )
        counts = KeyedTable(storage.join(folder, "counts"), num_partitions)
        counts.write_sums(blocks, count_ngrams, ["count"], col("count"))
        model = _build_model_from_counts(
            spark, folder, counts, order, num_tokens, discount_threshold
        )
        stored_counts = model._ask_counts(blocks, workspace)
        model._write_weights(blocks, stored_counts)
        if keep_scores:
            scores = model._scores(
                blocks, stored_counts, weights=None, smoothing=SMOOTHING
            )
            write_table(scores, storage.join(folder, _TRAINING_SCORES))
    storage.write_text(
        spark, storage.join(folder, _MANIFEST), json.dumps(asdict(model), indent=2)
    )
    return model
