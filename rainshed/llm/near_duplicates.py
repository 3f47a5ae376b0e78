"""Cluster near-duplicate documents with b-bit MinHash, verifying matches on the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative, regardless of their number.
2. Representatives that share an LSH band are candidates. Their packed signatures are compared by popcount, and
   likely matches are grouped into connected components.
3. Only the texts in these components are shuffled. Exact Jaccard similarity determines which of them match.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from rainshed.llm.arrays import lengths_to_offsets, from_binary, segment_sums, to_binary
from rainshed.llm.batches import select_id_and_text, with_measures
from rainshed.llm.linking import MatcherFactory, LinkCriteria, connect_within_groups
from rainshed.llm.minhash import MinHash, shingle_sets
from rainshed.llm.staging import Workspace
from rainshed.operators.joins import fits_broadcast
from rainshed.sources.scratch import materialize

_TILE_BYTES = 1 << 20
# Comparisons per tile are quadratic in its member count, so each member counts as at least this many bytes.
_MIN_MEMBER_BYTES = 1 << 10


def compute_sketches(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Add ``n_shingles``, a 128-bit ``set_digest``, the packed b-bit ``signature`` and the LSH keys in ``bands``."""

    def sketch_batch(texts: pa.Array) -> dict[str, pa.Array]:
        sets = shingle_sets(texts, minhash.shingle_words)
        minima = minhash.minima_of(sets)
        row_offsets = np.arange(len(sets) + 1)
        return {
            "n_shingles": pa.array(map(len, sets)),
            "set_digest": pa.array(map(xxh3_128_digest, sets)),
            "signature": to_binary(minhash.signatures(minima), row_offsets),
            "bands": pa.ListArray.from_arrays(
                row_offsets * minhash.bands, minhash.band_keys(minima).ravel()
            ),
        }

    return with_measures(
        documents,
        sketch_batch,
        "n_shingles bigint, set_digest binary, signature binary, bands array<bigint>",
    )


def _make_signature_matcher(minhash: MinHash) -> MatcherFactory:
    def build_matcher(contents: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        signatures = from_binary(contents, np.uint64)[0].reshape(len(contents), -1)
        threshold = minhash.least_estimate
        return (
            lambda member, others: minhash.estimate(
                signatures[member], signatures[others]
            )
            >= threshold
        )

    return build_matcher


def _make_exact_jaccard_matcher(minhash: MinHash) -> MatcherFactory:
    def build_matcher(texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        shingle_hashes = shingle_sets(texts, minhash.shingle_words)
        sizes = np.array(list(map(len, shingle_hashes)))
        shingles, shingle_ids = np.unique(
            np.concatenate(shingle_hashes), return_inverse=True
        )
        sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])

        def matches(member: int, others: np.ndarray) -> np.ndarray:
            in_member = np.zeros(len(shingles), bool)
            in_member[sets[member]] = True
            overlap = segment_sums(
                in_member[np.concatenate([sets[other] for other in others])],
                lengths_to_offsets(sizes[others]),
            )
            return (overlap > 0) & (
                100 * overlap
                >= minhash.percent * (sizes[member] + sizes[others] - overlap)
            )

        return matches

    return build_matcher


def _join_by_id(large: DataFrame, ids: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``id``, broadcasting the materialized ``ids`` if small enough to avoid shuffling ``large``."""
    return large.join(
        broadcast(ids) if fits_broadcast(ids, 16 << 20) else ids, "id", how
    )


def _prune_by_unique_shingles(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members with too many unique shingles (found in no other member) to reach the similarity threshold.

    This handles large groups of texts generated from the same template in linear time.
    """

    def extract_shingles(batch: pa.Array) -> dict[str, pa.Array]:
        sets = shingle_sets(batch, minhash.shingle_words)
        lists = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, sets))),
            np.concatenate(sets).view(np.int64),
        )
        return {"set_digest": pa.array(map(xxh3_128_digest, sets)), "shingles": lists}

    owner = xxhash64("set_digest").alias("owner")
    member_texts = _join_by_id(
        texts.toDF("id", "text"), members.select("id"), "left_semi"
    )
    sets = with_measures(
        member_texts, extract_shingles, "set_digest binary, shingles array<bigint>"
    )
    by_shingle = sets.select(owner, explode_outer("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    owners = by_shingle.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unique_counts = (
        owners.filter("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("private"))
    )

    member_sizes = members.join(sketches.select("id", "n_shingles", owner), "id")
    min_sizes = member_sizes.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    max_overlap = col("n_shingles") - coalesce("private", lit(0))
    min_union = col("n_shingles") + greatest("smallest", max_overlap) - max_overlap
    member_stats = member_sizes.join(min_sizes, "group").join(
        unique_counts, "owner", "left"
    )
    return member_stats.filter(100 * max_overlap >= minhash.percent * min_union).select(
        members.columns
    )


def _find_duplicate_components(
    sketches: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    tile_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``id`` and ``component`` for documents with a match. The sketches must have distinct shingle sets."""
    prune = partial(
        _prune_by_unique_shingles, sketches=sketches, texts=texts, minhash=minhash
    )
    signatures = sketches.selectExpr("id", "signature AS content")
    approximate = LinkCriteria(
        lambda members: members.join(signatures, "id"),
        _make_signature_matcher(minhash),
        prune,
    )
    exact = LinkCriteria(
        partial(_join_by_id, texts.toDF("id", "content")),
        _make_exact_jaccard_matcher(minhash),
        prune,
    )

    band_members = sketches.select(
        explode("bands").alias("group"), "id", lit(_MIN_MEMBER_BYTES).alias("bytes")
    )
    candidates = connect_within_groups(
        band_members, approximate, tile_bytes, workspace
    ).join(sketches, "id")
    set_bytes = greatest(8 * col("n_shingles"), lit(_MIN_MEMBER_BYTES)).alias("bytes")
    component_members = candidates.select(
        col("component").alias("group"), "id", set_bytes
    )
    return connect_within_groups(component_members, exact, tile_bytes, workspace)


def cluster_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_bytes: int = _TILE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` for each row.

    Every match is verified on the 64-bit hashes of all shingles. A true match is missed only with
    ``minhash.miss_probability``; buckets and groups are never capped and need not fit in a single task.

    Null texts and texts without words match nothing and are kept. Duplicate rows get identical results, and
    different texts with the same minimum ``doc_id`` count as a match. Rows with a null id cannot be matched: they
    are kept with a null component. Other columns are dropped.
    """
    texts = select_id_and_text(documents)
    with Workspace(documents.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.stage(compute_sketches(texts, minhash).drop("text"))
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        representatives = workspace.stage(
            eligible.groupBy("set_digest").agg(F.min("doc_id").alias("id"))
        )
        distinct = sketches.withColumnRenamed("doc_id", "id").join(
            representatives, ["id", "set_digest"], "left_semi"
        )
        components = _find_duplicate_components(
            distinct, texts, minhash, tile_bytes, workspace
        )

        min_id = coalesce("component", "id").alias("least")
        clusters = representatives.join(components, "id", "left").select(
            "set_digest", min_id
        )
        component = when(isnotnull("doc_id"), coalesce("least", "doc_id")).alias(
            "component_id"
        )
        result = sketches.join(clusters, "set_digest", "left").select(
            "doc_id", "n_shingles", component
        )
        return materialize(
            result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents kept by ``cluster_near_duplicates``, with all their columns.

    If several rows share a kept ``doc_id``, only the one whose text sorts first is retained.
    """
    clusters = cluster_near_duplicates(documents, minhash).filter("doc_id IS NOT NULL")
    id_stats = clusters.groupBy(col("doc_id").alias("id")).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.filter("NOT kept OR rows > 1").drop("rows"))
    keyed_docs = documents.select(
        col("doc_id").cast("bigint").alias("id"), struct("*").alias("document")
    )
    deduped = _join_by_id(keyed_docs, duplicate_ids, "left_anti")
    if not duplicate_ids.filter("kept").isEmpty():
        duplicates = _join_by_id(
            keyed_docs, duplicate_ids.filter("kept"), "left_semi"
        ).groupBy("id")
        deduped = deduped.union(
            duplicates.agg(
                min_by("document", struct("document.text", to_json("document")))
            )
        )
    return deduped.select("document.*")
