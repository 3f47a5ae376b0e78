"""Encode documents as token blocks and compute their n-gram keys.

A document's tokens are its words, with A-Z lowercased, followed by a boundary token. The boundary token also serves
as the context of the first token. A key is a 60-bit n-gram hash followed by three bits that encode n.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from rainshed.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    argsort_hashes,
    concat_ranges,
    run_starts,
    mix64,
)
from rainshed.llm.batches import select_id_and_text, rebatch_by_bytes
from rainshed.llm.words import Words

MAX_ORDER = 7
# Sentinel key for positions with too few preceding tokens to form an n-gram.
NO_NGRAM = 0


def build_token_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block of whole documents. Materialize before use: ``block`` ids are unstable until then."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, block_bytes):
            words = Words(block["text"], lower=True)
            encoded = pa.array(
                np.insert(words.hashes(), words.bounds[1:], GOLDEN_GAMMA)
            ).dictionary_encode()
            row = {
                "tokens": [len(encoded)],
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "lengths": [(words.counts() + 1).tobytes()],
                "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                # Split into byte planes (all first bytes, then all second bytes, etc.) for much better compression.
                "planes": [
                    encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
                ],
            }
            yield pa.record_batch(row)

    schema = "tokens bigint, doc_ids array<bigint>, lengths binary, vocabulary binary, planes binary"
    return (
        select_id_and_text(documents)
        .mapInArrow(encode_batches, schema)
        .withColumn("block", monotonically_increasing_id())
    )


def _ngram_keys(hashes: np.ndarray, n: int) -> np.ndarray:
    return (hashes.view(np.int64) & (np.iinfo(np.int64).max - MAX_ORDER)) | n


class Ngrams:
    """The n-grams, up to a given order, in one row from ``build_token_blocks``."""

    def __init__(self, block: pa.RecordBatch, order: int):
        self.document_bounds = lengths_to_offsets(
            from_binary(block["lengths"], np.int64)[0]
        )
        self._order = order
        self._vocabulary = from_binary(block["vocabulary"], np.uint64)[0]
        planes = from_binary(block["planes"])[0].reshape(4, -1)
        self._tokens = (
            np.stack(list(planes), axis=1).view("<i4").ravel().astype(np.intp)
        )

    def _keys_by_order(self) -> Iterator[np.ndarray]:
        """Yield the vocabulary's unigram keys, then for each n >= 2 the keys of the n-grams ending at each token.

        An n-gram's hash is the sum of its token hashes, each mixed once for every token that follows it.
        """
        yield _ngram_keys(vocabulary := self._vocabulary, 1)
        hashes = vocabulary[self._tokens]
        lengths = np.diff(self.document_bounds)
        for n in range(2, self._order + 1):
            vocabulary = mix64(vocabulary)
            hashes += np.roll(vocabulary[self._tokens], n - 1)
            keys = _ngram_keys(hashes, n)
            keys[
                concat_ranges(self.document_bounds[:-1], np.minimum(lengths, n - 2))
            ] = NO_NGRAM
            yield keys

    def counted(self, key_range: range) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys in ``key_range`` and their counts."""
        unigrams, *higher_orders = self._keys_by_order()
        keys = np.concatenate(
            [
                keys[(key_range[0] <= keys) & (keys <= key_range[-1])]
                for keys in (unigrams, *higher_orders)
            ]
        )
        keys.sort()
        starts = run_starts(keys)
        distinct = keys[starts]
        counts = np.diff(starts, append=len(keys))
        token_ids = np.flatnonzero(
            (key_range[0] <= unigrams) & (unigrams <= key_range[-1])
        )
        token_ids = token_ids[np.argsort(unigrams[token_ids])]
        counts[np.searchsorted(distinct, unigrams[token_ids])] = np.bincount(
            self._tokens
        )[token_ids]
        return distinct, counts

    def indexed(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the sorted distinct keys and, for each n, the key index of the n-gram ending at each token.

        An n-gram's context is the (n-1)-gram ending at the previous token; the first token wraps around to the last.
        """
        keys = np.concatenate(list(self._keys_by_order()))
        sort_order = argsort_hashes(keys)
        keys = keys[sort_order]
        indices = np.empty_like(sort_order)
        is_first = np.append(True, keys[1:] != keys[:-1])
        indices[sort_order] = np.cumsum(is_first) - 1
        return keys[is_first], [
            indices[self._tokens],
            *indices[len(self._vocabulary) :].reshape(-1, len(self._tokens)),
        ]
