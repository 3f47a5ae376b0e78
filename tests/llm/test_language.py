from collections import Counter, defaultdict
from math import log2
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rainshed.llm import queries
from rainshed.llm.language import fit_language_model
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, binary, make_documents_df

TRAINING = {
    "en": ["the cat sat on the mat", "that is the thing", "a"],
    "de": ["der Bär ißt", "die Katze saß da"],
}


def reference_code_length(text, train_texts, order):
    """Return the PPM code length in bits, using escape method C and excluding bytes seen in longer contexts."""
    counts_by_context = defaultdict(Counter)
    for sample in map(str.encode, train_texts):
        for i, byte in enumerate(sample):
            for length in range(min(i, order) + 1):
                counts_by_context[sample[i - length : i]][byte] += 1
    bits, data = 0.0, (text or "").encode()
    for i, byte in enumerate(data):
        excluded = set()
        for counts in filter(
            None,
            (
                counts_by_context[data[i - length : i]]
                for length in range(min(i, order), -1, -1)
            ),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, text, lang) for lang, texts in TRAINING.items() for text in texts]
    invalid_rows = [(None, None, "fr"), (2, "", "es"), (3, "sans étiquette", None)]
    return fit_language_model(
        make_documents_df(spark, [*rows, rows[0], *invalid_rows], "lang string")
    )


@pytest.mark.parametrize("window_bytes", [7, 1 << 20])
def test_code_lengths_match_reference(model, monkeypatch, window_bytes):
    monkeypatch.setattr("rainshed.llm.language._WINDOW_BYTES", window_bytes)
    texts = ["the cat ißt", "th", "t", "saß that thing on der mat", *EDGE_CASE_TEXTS]
    expected = [
        [reference_code_length(text, TRAINING[lang], 3) for lang in ("de", "en")]
        for text in texts
    ]
    assert list(model.trees) == ["de", "en"]
    assert model.code_lengths(binary(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"", b"t", b"the", b"zat", b"qqq", b"on the"])
def test_next_byte_probabilities_sum_to_one(model, context):
    bits = model.code_lengths(
        pa.array([context, *(context + bytes([byte]) for byte in range(256))])
    )
    assert np.exp2(bits[0] - bits[1:]).sum(axis=0) == pytest.approx([1, 1])


def test_predicts_expected_languages_for_edge_case_rows(spark, model):
    long_text = "the cat " * 10 + "die Katze saß " * 200_000
    rows = [
        (None, "the mat"),
        (1, None),
        (2, ""),
        (3, "12 !?"),
        (4, "der Bär"),
        (4, "der Bär"),
        (5, long_text),
    ]
    actual = collect_rows(
        model.identify(make_documents_df(spark, rows)),
        "doc_id",
        "lang_pred",
        "score",
        "bits_per_byte",
    )
    assert [lang for _, lang, _, _ in actual] == [
        "en",
        "und",
        "und",
        "und",
        "de",
        "de",
        "de",
    ]
    assert all(
        (score, bits) == (0, None) if lang == "und" else 0.9 < score <= 1
        for _, lang, score, bits in actual
    )
    assert collect_rows(model.identify(make_documents_df(spark, []))) == []


def test_breaks_ties_alphabetically_and_limits_sample_size(spark):
    rng = Random(2)
    random_rows = [
        (n, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100)), "zz")
        for n in range(300)
    ]
    tied_rows = [(0, "αβγ", "b"), (0, "αβγ", "a")]
    model = fit_language_model(
        make_documents_df(spark, random_rows + tied_rows, "lang string"),
        total_bytes=3_000,
    )
    assert 1_000 < len(model.trees["zz"].nodes) <= 4 * 1_100
    assert collect_rows(
        model.identify(make_documents_df(spark, [(0, "αβγ" * 9)])), "lang_pred", "score"
    ) == [("a", 0.5)]


def test_empty_model_predicts_undetermined_language(spark):
    model = fit_language_model(make_documents_df(spark, [], "lang string"))
    assert collect_rows(
        model.identify(make_documents_df(spark, [(1, "text")])), "lang_pred", "score"
    ) == [("und", 0)]


def test_held_out_accuracy(spark, medium_snapshot):
    labeled_df = queries.read_corpus_table(spark, medium_snapshot, "documents")
    predictions_df = queries.predicted_languages(spark, medium_snapshot).join(
        labeled_df, "doc_id"
    )
    held_out = collect_rows(predictions_df.filter("held_out"), "lang", "lang_pred")
    assert (
        len(held_out) > 200
        and np.mean([lang == predicted for lang, predicted in held_out]) > 0.98
    )
