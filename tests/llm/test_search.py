from collections import Counter
from math import ceil, log1p
from random import Random

import numpy as np
import pytest

from rainshed.llm import equivalent_sql, queries
from rainshed.llm.search import search
from rainshed.llm.wand import IMPACT_STEP, TopKHits, ShardIndex
from tests.comparing import assert_close, assert_matches_sql, collect_rows
from tests.llm.corpora import (
    binary,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
    split_words,
)


class BruteForceBM25:
    def __init__(self, rows):
        self.bags = [
            (doc_id, Counter(split_words(text, lower=True))) for doc_id, text in rows
        ]
        self.average = sum(bag.total() for _, bag in self.bags) / len(rows)
        doc_freqs = Counter(term for _, bag in self.bags for term in bag)
        self.idf = {
            term: log1p((len(rows) - count + 0.5) / (count + 0.5))
            for term, count in doc_freqs.items()
        }

    def best(self, query, k):
        terms = set(split_words(query, lower=True))
        hits = []
        for doc_id, bag in self.bags:
            length_norm = 1.2 * (0.25 + 0.75 * bag.total() / self.average)
            impacts = [
                self.idf[term] * (bag[term] * 2.2 / (bag[term] + length_norm))
                for term in terms & bag.keys()
            ]
            if impacts and doc_id is not None:
                hits.append(
                    (
                        doc_id,
                        sum(ceil(impact / IMPACT_STEP) for impact in impacts)
                        * IMPACT_STEP,
                    )
                )
        return sorted(hits, key=lambda hit: (-hit[1], hit[0]))[:k]


def test_pruning_skips_most_documents_and_matches_brute_force():
    rng = Random(8)
    texts = [generate_text(rng, rng.randrange(1, 150), 2_000) for _ in range(3_000)]
    brute_force = BruteForceBM25(list(enumerate(texts)))
    index = ShardIndex(
        np.arange(len(texts)), binary(texts), 1.2, 0.75, brute_force.average
    )
    term_ids = {
        term.decode(): term_id for term_id, term in enumerate(index.terms.to_pylist())
    }
    index.weigh(np.array([brute_force.idf[term] for term in term_ids]))
    for length in [1, 2, 3, 5, 10, 100] * 5:
        query, top_hits = generate_text(rng, length, 2_000), TopKHits(10, 0.0, 0)
        index.search(
            np.array(
                [term_ids[term] for term in set(query.split()) & term_ids.keys()],
                np.int64,
            ),
            top_hits,
        )
        assert_close(
            list(zip(top_hits.ids, top_hits.scores)), brute_force.best(query, 10)
        )
    assert index.evaluated < 0.05 * 30 * len(texts)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3_000])
def test_sharded_search_matches_brute_force(spark, shard_bytes):
    rng = Random(9)
    texts = [generate_text(rng, rng.randrange(1, 80), 500) for _ in range(300)] + [
        "tied w1 text"
    ] * 100
    rng.shuffle(texts)
    rows = with_edge_case_rows([*texts, generate_text(rng, 20_000) + " finale"])
    query_rows = [
        *enumerate(
            [
                "TIED",
                "w1 w2 w40",
                texts[0],
                texts[1],
                "finale",
                "unheard",
                "",
                None,
                "漢字 one",
            ]
        )
    ]
    queries_df = make_documents_df(
        spark, [*query_rows, query_rows[1], (None, "w1")]
    ).withColumnRenamed("doc_id", "query_id")

    brute_force = BruteForceBM25(rows)
    expected = [
        (n, rank, *hit)
        for n, text in query_rows
        for rank, hit in enumerate(brute_force.best(text, 5), 1)
    ]
    assert_close(
        collect_rows(
            search(
                make_documents_df(spark, rows), queries_df, k=5, shard_bytes=shard_bytes
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["a"]), ([None, ""], ["a"]), (["a"], [])]
)
def test_empty_corpus_or_queries_return_no_hits(spark, texts, asked):
    queries_df = make_documents_df(spark, enumerate(asked)).withColumnRenamed(
        "doc_id", "query_id"
    )
    assert (
        collect_rows(search(make_documents_df(spark, enumerate(texts)), queries_df))
        == []
    )


def test_similar_documents_matches_equivalent_sql(spark, small_snapshot, small_corpus):
    assert_matches_sql(
        queries.similar_documents(spark, small_snapshot),
        equivalent_sql.SIMILAR_DOCUMENTS,
        small_corpus,
    )
