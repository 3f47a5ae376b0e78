from itertools import combinations
from random import Random

import numpy as np
import pytest

from rainshed.llm import queries
from rainshed.llm.minhash import MinHash, shingle_sets
from rainshed.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.comparing import collect_rows
from tests.llm.corpora import (
    binary,
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def get_shingles(text):
    words = split_words(text, lower=True)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_clusters(rows, threshold_pct):
    shingles = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    cluster_ids = {doc_id: doc_id for doc_id in [*shingles, None]}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            cluster_ids[a] != cluster_ids[b]
            and overlap
            and 100 * overlap
            >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            min_label, max_label = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in cluster_ids.items()
            }
    return sort_rows(
        (
            doc_id,
            len(get_shingles(text)),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id, text in rows
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = Random(6)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 80)
    long_text = generate_text(rng, 40_000)
    unique_words = [f"n{i}" for i in range(200)]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(90)),
        *(f"{shared_prefix} {generate_text(rng, 15)}" for _ in range(30)),
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 100, 7)),
        *(generate_text(rng, 30) for _ in range(20)),
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[:60_000],
        "ONE",
        "one\ttwo",
        "One  two ",
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.mark.parametrize("tile_bytes", [1 << 20, 8 << 10])
def test_clusters_match_brute_force(spark, rows, tile_bytes):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), MinHash(percent=85, band_rows=7), tile_bytes
    )
    assert collect_rows(clusters_df) == brute_force_duplicate_clusters(rows, 85)


def test_avoids_all_pairs_comparison_for_templated_documents(spark, shuffled_rows):
    template = " ".join(f"t{i}" for i in range(104))
    texts = [
        f"{template} " + " ".join(f"{doc_id}-{i}" for i in range(12))
        for doc_id in range(1_500)
    ]
    rows = list(enumerate([*texts, f"{texts[77]} tail"]))
    shuffle_baseline = shuffled_rows()
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows),
        MinHash(percent=85, band_rows=7),
        tile_bytes=2 << 10,
    )
    assert collect_rows(clusters_df.filter("NOT kept"), "doc_id", "component_id") == [
        (1_500, 77)
    ]
    assert shuffled_rows() - shuffle_baseline < 400 * len(rows)


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    def make_text(num_shingles, prefix):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = [
        (1, make_text(100, "a")),
        (2, make_text(80, "a")),
        (3, make_text(100, "b")),
        (4, make_text(79, "b")),
        (5, None),
        (6, None),
    ]
    documents_df = make_documents_df(
        spark, [*rows, rows[0], rows[1], (None, make_text(100, "a"))]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "id") == [
        (doc_id, "clash") for doc_id in (None, 1, 3, 4, 5, 6)
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_hash_collisions(bits):
    minhash = MinHash(bits=bits, shingle_words=1)
    for overlap in (0, 100, 180):
        estimates = []
        for trial in range(40):
            texts = [
                " ".join(f"{trial}-{n}" for n in range(start, start + 200))
                for start in (0, 200 - overlap)
            ]
            signatures = minhash.signatures(
                minhash.minima_of(shingle_sets(binary(texts), 1))
            )
            estimates.extend(minhash.estimate(signatures[0], signatures[1:]))
        assert signatures[0].nbytes == 32 * bits
        assert (
            np.mean(estimates) == pytest.approx(overlap / (400 - overlap), abs=0.025)
            and np.std(estimates) < 0.08
        )


def test_false_negative_probability_is_negligible():
    assert (
        MinHash().miss_probability < 1e-5
        and MinHash(percent=85, band_rows=7).miss_probability < 1e-6
    )


def test_empty_input(spark):
    assert collect_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, small_snapshot, small_corpus):
    rows = [
        (row["doc_id"], row["text"]) for row in small_corpus["documents"].to_pylist()
    ]
    assert collect_rows(
        queries.near_duplicate_classes(spark, small_snapshot)
    ) == brute_force_duplicate_clusters(rows, 85)
