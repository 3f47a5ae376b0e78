from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from math import log10
from random import Random
from zlib import crc32

import pyarrow as pa
import pytest

from rainshed.llm import equivalent_sql, queries
from rainshed.llm.katz import RESERVED_MASS, KatzModel, fit_katz, good_turing_counts
from rainshed.llm.keyed_tables import KeyedTable
from tests.comparing import (
    assert_close,
    assert_matches_sql,
    collect_rows,
    collect_values,
)
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)

BOUNDARY = " "


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.followers[context[start:]][token] += 1
        count_histograms = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            count_histograms[len(context)].update(counts.values())
        self.discounted = [
            good_turing_counts(histogram, 5) for histogram in count_histograms
        ]
        self.unknown_words = len(self.followers[()]) + 1
        self.weight = cache(self.weight)

    def events(self, text):
        tokens = (BOUNDARY, *split_words(text, lower=True), BOUNDARY)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def seen(self, context, count, total):
        return (
            self.discounted[len(context)][count]
            if count <= 5
            else count - RESERVED_MASS
        ) / total

    def weight(self, context):
        """Return the total count and backoff weight for the context."""
        counts = self.followers[context]
        total = counts.total()
        leftover_mass = 1 - sum(
            self.seen(context, count, total) for count in counts.values()
        )
        normalizer = (
            1 - sum(self.probability(context[1:], token) for token in counts)
            if context
            else self.unknown_words
        )
        return total, leftover_mass / normalizer

    def probability(self, context, token):
        total, weight = self.weight(context)
        if count := self.followers[context][token]:
            return self.seen(context, count, total)
        return weight * (self.probability(context[1:], token) if context else 1)

    def score(self, text):
        return sum(log10(self.probability(*ngram)) for ngram in self.events(text))


def test_total_discount_matches_good_turing_estimate():
    count_histogram = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35, 7: 500}
    discounted = good_turing_counts(count_histogram, 5)
    assert discounted[1] == pytest.approx((0.6 - 0.21) / 0.79)
    assert sum(
        count_histogram[count] * (count - discounted[count]) for count in range(1, 6)
    ) == pytest.approx(count_histogram[1])
    assert good_turing_counts({2: 3}, 2) == [0, 1 - RESERVED_MASS, 2 - RESERVED_MASS]


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 1 << 20), (3, 3_000)])
def test_scores_match_reference_model(spark, tmp_path, order, block_bytes):
    rng = Random(10)
    texts = [generate_text(rng, rng.randrange(40), 3_000) for _ in range(300)]
    train_rows = with_edge_case_rows(
        [*texts, *["always together"] * 9, generate_text(rng, 4_000)]
    )
    unseen_texts = [generate_text(rng, 30, 9_000) for _ in range(40)] + [
        "always apart",
        "W1 w1 Ünï",
    ]
    rows = train_rows + list(enumerate(unseen_texts, 1_000))
    reference = ReferenceKatzModel([text for _, text in train_rows], order)

    for context in [
        (),
        (BOUNDARY,),
        ("w1",),
        ("always",),
        ("never",),
        (BOUNDARY, "always"),
        ("w1", "w2"),
    ]:
        context = context[1 - order :]
        known_mass = sum(
            reference.probability(context, token)
            for token in list(reference.followers[()])
        )
        assert known_mass + reference.unknown_words * reference.probability(
            context, "never"
        ) == pytest.approx(1, abs=1e-9)

    fit_katz(
        make_documents_df(spark, train_rows),
        str(tmp_path),
        order,
        block_bytes=block_bytes,
    )
    scores_df = KatzModel.load(spark, str(tmp_path)).score(
        make_documents_df(spark, rows), block_bytes=block_bytes
    )
    expected = sort_rows(
        (doc_id, len(split_words(text)) + 1, reference.score(text))
        for doc_id, text in rows
    )
    assert_close(collect_rows(scores_df, "doc_id", "n_tokens", "score"), expected)
    with pytest.raises(FileExistsError):
        fit_katz(make_documents_df(spark, train_rows), str(tmp_path))


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 1 << 20), (4, 6_000)])
def test_saved_training_scores_equal_recomputed_scores(
    spark, tmp_path, order, block_bytes
):
    rng = Random(11)
    train_df = make_documents_df(
        spark,
        with_edge_case_rows(
            [generate_text(rng, rng.randrange(30), 500) for _ in range(200)]
        ),
    )
    fit_katz(train_df, str(tmp_path), order, block_bytes=block_bytes, keep_scores=True)
    model = KatzModel.load(spark, str(tmp_path))
    assert collect_rows(model.training_scores(spark)) == collect_rows(
        model.score(train_df)
    )


def test_query_scores_all_rows_without_redundant_ngram_lookups(
    spark, tmp_path, monkeypatch
):
    rng = Random(12)
    rows = with_edge_case_rows([generate_text(rng, 20, 500) for _ in range(200)]) + [
        (None, "w1 nowhere else")
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    train_rows = [
        (doc_id, text)
        for doc_id, text in rows
        if doc_id is not None and crc32(str(doc_id).encode()) % 10
    ]
    model = fit_katz(make_documents_df(spark, train_rows), str(tmp_path / "model"))
    expected = collect_rows(model.score(make_documents_df(spark, rows)))
    original_look_up = KeyedTable.look_up
    lookup_token_counts = Counter()

    def spy_look_up(table, blocks, *args):
        lookup_token_counts[table.uri.rpartition("/")[2]] += sum(
            collect_values(blocks, "tokens")
        )
        return original_look_up(table, blocks, *args)

    monkeypatch.setattr(KeyedTable, "look_up", spy_look_up)
    scores_df = queries.language_model_scores(spark, str(tmp_path))
    assert_close(collect_rows(scores_df.drop("held_out", "train_tokens")), expected)
    total_tokens = sum(collect_values(scores_df, "n_tokens"))
    assert lookup_token_counts == {
        "counts": total_tokens,
        "weights": total_tokens - model.tokens,
    }


@pytest.mark.parametrize("rows", [[], [(None, "a b")], [(1, "a b")]])
def test_query_handles_empty_training_or_held_out_split(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scores_df = queries.language_model_scores(spark, str(tmp_path))
    assert collect_rows(scores_df, "doc_id", "n_known") == [
        (doc_id, 3 if doc_id else 0) for doc_id, _ in rows
    ]


def test_accepts_empty_input_but_raises_on_missing_model_files(spark, tmp_path):
    model = fit_katz(make_documents_df(spark, []), str(tmp_path))
    assert collect_rows(model.score(make_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0)
    ]
    assert collect_rows(model.score(make_documents_df(spark, []))) == []
    with pytest.raises(Exception, match="does not find"):
        replace(model, folder=f"{model.folder}/elsewhere").score(
            make_documents_df(spark, [(1, "a b")])
        )


def test_query_matches_unigram_sql(spark, small_snapshot, small_corpus):
    documents = small_corpus["documents"]
    held_out = pa.array(
        crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in documents["doc_id"].to_pylist()
    )
    scores_df = queries.language_model_scores(spark, small_snapshot)
    tables = {"documents": documents.append_column("held_out", held_out)}
    assert_matches_sql(scores_df.drop("score"), equivalent_sql.UNIGRAM_SCORES, tables)
    assert all(
        base_score < score < 0
        for base_score, score in collect_rows(
            scores_df.filter("NOT held_out"), "base_score", "score"
        )
    )
