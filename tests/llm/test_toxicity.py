"""Tests for toxicity scoring. All toxic terms and their obfuscated variants are synthetic."""

from random import Random

import pytest

from rainshed.llm import queries
from rainshed.llm.folding import fold_text
from rainshed.llm.toxicity import Lexicon, fit_lexicon
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

LEXICON = Lexicon(
    {"trash": 1.0, "fool*": 0.5, "foolish": 2.0, "go away": 0.25},
    ["trash can", "april fool*"],
)


@pytest.mark.parametrize(
    "disguised",
    [
        "TRASH",
        "tr4sh",
        "7r@5h",
        "tra$h",
        "тrаѕh",
        "ｔｒａｓｈ",
        "𝐭𝐫𝐚𝐬𝐡",
        "tr\u200bash",
        "t\u0336rash",
        "@trash!!",
    ],
)
def test_fold_text_normalizes_obfuscated_words(disguised):
    assert fold_text(disguised) == " trash "


def test_fold_text_preserves_numbers_and_accents_and_splits_on_punctuation():
    assert fold_text("455 año,\nano-$5") == " 455 año ano 5 "
    assert (
        fold_text("f00l") == fold_text("foo1") == fold_text("FOOL")
        and fold_text("") == " "
    )


def test_terms_match_whole_words_outside_exceptions(spark):
    cases = {
        "you TR4SH trash": 2.0,
        "trashy potrash": 0.0,
        "the trash can is full of trash": 1.0,
        "trash cannot": 1.0,
        "fools, so foolish": 2.5,
        "April fools": 0.0,
        "go   away!": 0.25,
        "fine " * 300_000 + "trash": 1.0,
    }
    scored_df = LEXICON.score(make_documents_df(spark, enumerate(cases)))
    assert collect_rows(scored_df, "doc_id", "hit_weight") == list(
        enumerate(cases.values())
    )


def test_scores_decrease_with_length_and_edge_cases_get_minimum_score(spark):
    rows = [
        (0, "trash " + "fine " * 10),
        (1, "trash " + "fine " * 2_000),
        (2, "fine"),
        (2, "fine"),
        (None, None),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 3)
    scores = [
        score
        for _, score in collect_rows(
            LEXICON.score(make_documents_df(spark, rows)), "doc_id", "score"
        )
    ]
    assert 1 > scores[1] > 0.5 > scores[2] > scores[0] > 0 and set(scores[3:]) == {
        scores[0]
    }
    assert collect_rows(LEXICON.score(make_documents_df(spark, []))) == []


def test_fit_lexicon_learns_words_stems_and_exceptions(spark):
    rng = Random(7)
    benign_words = ["".join(rng.choices("bcdfghkmnp", k=6)) for _ in range(300)]

    def make_text(*injected_terms):
        return " ".join(
            rng.sample(
                [*rng.choices(benign_words, k=60), *injected_terms],
                60 + len(injected_terms),
            )
        )

    toxic = [
        make_text("zounds", f"varix{rng.choice('aeouy')}{rng.choice('stuvwxyz')}")
        for _ in range(60)
    ]
    clean = [make_text("zounds good") for _ in range(12)] + [
        make_text() for _ in range(400)
    ]
    duplicates = [make_text("zounds", "bystander")] * 30
    rows = (
        [(1, t, 1) for t in toxic + duplicates]
        + [(1, t, 0) for t in [*clean, *EDGE_CASE_TEXTS]]
        + [(None, "zounds", None)]
    )
    lexicon = fit_lexicon(make_documents_df(spark, rows, "toxic int"))

    assert "zounds good" in lexicon.exceptions and "bystander" not in lexicon.terms
    eval_texts = [
        make_text("Z0UNDS", "zounds"),
        make_text("varixqq", "v4rixrr"),
        make_text("zounds good"),
        make_text("bystander"),
        make_text(),
    ]
    scores = collect_rows(
        lexicon.score(make_documents_df(spark, enumerate(eval_texts))),
        "doc_id",
        "score",
    )
    assert [score >= 0.3 for _, score in scores] == [True, True, False, False, False]


@pytest.mark.parametrize("rows", [[], [(1, "a b", 1)] * 3, [(1, None, 1), (2, "", 0)]])
def test_fit_lexicon_learns_nothing_without_text_from_both_classes(spark, rows):
    documents_df = make_documents_df(spark, rows, "toxic int")
    assert all(
        score < 0.1
        for (score,) in collect_rows(
            fit_lexicon(documents_df).score(documents_df), "score"
        )
    )


def test_held_out_accuracy(spark, medium_snapshot):
    labels_df = queries.read_corpus_table(spark, medium_snapshot, "labels")
    scored_df = queries.toxicity_scores(spark, medium_snapshot).join(
        labels_df, "doc_id"
    )
    outcomes = collect_rows(scored_df.filter("held_out"), "toxic", "predicted")
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) > outcomes.count(
        (1, 0)
    )
