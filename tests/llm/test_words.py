import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rainshed.llm.batches import iter_sorted_groups, rebatch_by_bytes
from rainshed.llm.tokens import TokenEncoder
from rainshed.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, binary, split_words

TRICKY_TEXTS = st.lists(
    st.text(" \t\n\r\x0b\x0c\x85\u00a0\u2003\u3000'sAbé1.漢🙂", max_size=60),
    min_size=1,
    max_size=8,
)


@settings(deadline=None)
@given(TRICKY_TEXTS)
def test_words_match_regex_split_without_hash_collisions(texts):
    texts = [*texts, *EDGE_CASE_TEXTS]
    words = Words(binary(["sliced off", *texts])[1:], lower=True)
    expected = [split_words(text, True) for text in texts]
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.counts().tolist() == list(map(len, expected))
    assert [word.decode() for word in words.to_arrow().to_pylist()] == flat_words
    assert words.code_points().tolist() == list(map(len, flat_words))
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_rebatching_and_grouping_are_independent_of_input_batch_size():
    batch = pa.record_batch(
        {
            "key": np.arange(100) // 30,
            "text": ["x" * (37 * n % 500) for n in range(100)],
        }
    )

    def split_into_batches(size):
        return [batch[start : start + size] for start in range(0, 100, size)]

    rebatched = list(rebatch_by_bytes([batch], 2_000))
    assert len(rebatched) > 10 and pa.concat_batches(rebatched) == batch
    assert list(rebatch_by_bytes(split_into_batches(7), 2_000)) == rebatched
    group_sizes = [
        (key, sum(map(len, parts)))
        for key, parts in iter_sorted_groups(split_into_batches(7), "key")
    ]
    assert group_sizes == [(0, 30), (1, 30), (2, 30), (3, 10)]


def split_ids(encoder, texts):
    ids, offsets = encoder.encode(binary(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=300)
@given(TRICKY_TEXTS)
def test_token_ids_match_reference_tokenizer(encoder, plain_ids, texts):
    assert split_ids(encoder, texts) == list(map(plain_ids, texts))


def test_token_ids_match_reference_for_edge_case_corpus_and_long_texts(
    encoder, plain_ids, small_corpus
):
    for texts in (
        EDGE_CASE_TEXTS,
        small_corpus["documents"]["text"].to_pylist(),
        ["a" + " " * 1_100_000 + "b"],
    ):
        assert split_ids(encoder, texts) == list(map(plain_ids, texts))


def test_invalid_utf8_bytes_are_replaced(encoder, plain_ids):
    # Synthetic input with deliberately invalid UTF-8.
    ids, offsets = encoder.encode(
        pa.array([b"one \xff\xfe two \xe6\xbc", b"three four"])
    )
    assert ids.tolist() == plain_ids("one \ufffd\ufffd two \ufffd") + plain_ids(
        "three four"
    )
    assert offsets[-1] - offsets[-2] == 3


def test_encoder_supports_other_vocabulary_types(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path)
        .encode("Some Words here", add_special_tokens=False)
        .ids
    )
    assert split_ids(TokenEncoder(spark, 7, path), ["Some Words here", None]) == [
        [*expected, 7],
        [7],
    ]
