"""Exact BM25 top-k search: each shard is searched independently using corpus-wide statistics, then hits are merged.

Documents are indexed in the partitions they are read into. Each task indexes one shard at a time and streams query
batches against it from the shared folder, so neither side has to fit in memory. A large corpus is searched in tiers
that grow by a factor of eight. A query's k-th hit from earlier tiers is its initial threshold in later tiers,
so those shards prune from the start and return only a few hits per query in total.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    length,
    lit,
    log1p,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from rainshed.llm.batches import (
    select_id_and_text,
    rebatch_by_rows,
    rebatch_by_bytes,
    text_bytes,
)
from rainshed.llm.staging import Workspace, read_batches
from rainshed.llm.wand import TopKHits, ShardIndex
from rainshed.llm.words import Words
from rainshed.operators.joins import salt_column
from rainshed.sources.literals import create_local_df
from rainshed.sources.scratch import materialize
from rainshed.sources.storage import qualify_path

SHARD_BYTES = 10 << 20
_TIER_GROWTH = 8
_MIN_SHARDS_PER_TIER = 4
_QUERIES_PER_BLOCK = 1024


@dataclass(frozen=True)
class Bm25:
    """BM25 over a query's distinct, ASCII-lowercased terms, with ``idf = ln(1 + (N - n + 0.5) / (n + 0.5))``."""

    k1: float = 1.2
    b: float = 0.75


def term_statistics(texts: DataFrame) -> DataFrame:
    """Return the document frequency (``documents``) and total count (``occurrences``) of each ``term``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, SHARD_BYTES):
            terms, _, term_ids, frequencies = Words(batch["text"], lower=True).bag()
            occurrences = np.bincount(term_ids, frequencies).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": terms,
                    "documents": np.bincount(term_ids),
                    "occurrences": occurrences,
                }
            )

    counts = texts.mapInArrow(
        count_terms, "term binary, documents bigint, occurrences bigint"
    )
    return counts.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")
    )


def _weight_query_terms(
    queries: DataFrame, term_stats: DataFrame, num_docs: int
) -> DataFrame:
    """Return each query's ``terms`` with their ``idf``, dropping terms that are not in the corpus."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, SHARD_BYTES):
            terms, row_indices, term_ids, _ = Words(batch["text"], lower=True).bag()
            yield pa.record_batch(
                {
                    "query_id": batch["query_id"].take(row_indices),
                    "term": terms.take(term_ids),
                }
            )

    texts = queries.select(col("query_id").cast("bigint"), text_bytes()).filter(
        "query_id IS NOT NULL"
    )
    idf = log1p((num_docs - col("documents") + 0.5) / (col("documents") + 0.5)).alias(
        "idf"
    )
    terms = (
        texts.mapInArrow(tokenize, "query_id bigint, term binary")
        .distinct()
        .join(term_stats, "term")
    )
    return terms.groupBy("query_id").agg(
        collect_list(struct("term", idf)).alias("terms")
    )


def _search_block(index: ShardIndex, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    terms, idf = queries["terms"].flatten().flatten()
    term_ids = pc.index_in(terms, index.terms).fill_null(-1).to_numpy().astype(np.int64)
    weights = np.zeros(len(index.terms) + 1)
    weights[term_ids] = idf.to_numpy()
    index.weigh(weights)

    results = [
        TopKHits(k, *floor)
        for floor in zip(
            queries["floor_score"].to_pylist(), queries["floor_id"].to_pylist()
        )
    ]
    for top_k, ids in zip(
        results,
        np.split(term_ids, np.cumsum(queries["terms"].value_lengths())[:-1]),
        strict=True,
    ):
        index.search(ids[ids >= 0], top_k)
    hits = {
        "query_id": np.repeat(
            queries["query_id"].to_numpy(), [len(top_k.ids) for top_k in results]
        ),
        "doc_id": np.concatenate([top_k.ids for top_k in results]),
        "score": np.concatenate([top_k.scores for top_k in results]),
    }
    return pa.record_batch(hits)


def _search_all_shards(
    texts: DataFrame,
    queries_uri: str,
    k: int,
    bm25: Bm25,
    avg_doc_length: float,
    shard_bytes: int,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_bytes(batches, shard_bytes):
            index = ShardIndex(
                shard["doc_id"].to_numpy(),
                shard["text"],
                bm25.k1,
                bm25.b,
                avg_doc_length,
            )
            for queries in rebatch_by_rows(
                read_batches(queries_uri, _QUERIES_PER_BLOCK), _QUERIES_PER_BLOCK
            ):
                yield _search_block(index, queries, k)
            del index

    return texts.mapInArrow(
        search_partition, "query_id bigint, doc_id bigint, score double"
    )


def _split_into_tiers(texts: DataFrame, num_shards: int) -> Iterator[DataFrame]:
    """Hash-split the corpus into growing tiers. All but the last are sparse, so are repartitioned into full shards."""
    tier_ends = [num_shards]
    while tier_ends[0] >= _TIER_GROWTH * _MIN_SHARDS_PER_TIER:
        tier_ends.insert(0, tier_ends[0] // _TIER_GROWTH)
    bucket = pmod(xxhash64("doc_id"), num_shards)
    for start, end in pairwise([0, *tier_ends]):
        tier = texts.filter((start <= bucket) & (bucket < end))
        num_tasks = ceil(1.1 * (end - start))
        yield (
            tier
            if end == num_shards
            else tier.repartitionById(
                num_tasks, salt_column(["doc_id"], lit(num_tasks))
            )
        )


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the top ``k`` hits per query (``query_id``, ``text``) as ``query_id``, ``rank``, ``doc_id``, ``score``.

    Results match exhaustive scoring with each term's contribution rounded up to a multiple of ``wand.IMPACT_STEP``.
    Ties are broken by ascending ``doc_id``. A hit must share a term with the query, so null and empty texts never
    match. Duplicate documents are separate hits, whereas rows with the same ``query_id`` are merged into one
    query of all their terms. Queries with a null id are dropped, and documents with a null id only contribute to
    the corpus statistics. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    rank_col = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "doc_id"))
        .alias("rank")
    )
    with Workspace(spark, "search") as workspace:
        term_stats = workspace.stage(term_statistics(texts))
        num_docs = documents.count()
        totals = term_stats.agg(
            F.sum("occurrences"), F.sum(col("occurrences") * (length("term") + 1))
        )
        [(num_words, corpus_bytes)] = totals.fillna(1).collect()
        query_terms = workspace.stage(
            _weight_query_terms(queries, term_stats, num_docs)
        )

        top_k = create_local_df(
            spark, [], "query_id bigint, rank int, doc_id bigint, score double"
        )
        for tier in _split_into_tiers(
            texts.filter("doc_id IS NOT NULL"), ceil(corpus_bytes / shard_bytes)
        ):
            floors = top_k.filter(col("rank") == k).selectExpr(
                "query_id", "score AS floor_score", "doc_id AS floor_id"
            )
            queries_uri = qualify_path(spark, workspace.new_path())
            query_terms.join(floors, "query_id", "left").fillna(0).hint(
                "rebalance"
            ).write.parquet(queries_uri)
            hits = _search_all_shards(
                tier, queries_uri, k, bm25, num_words / max(num_docs, 1), shard_bytes
            ).union(top_k.drop("rank"))
            top_k = workspace.stage(
                hits.select("query_id", rank_col, "doc_id", "score").filter(
                    col("rank") <= k
                )
            )
        return materialize(top_k)
