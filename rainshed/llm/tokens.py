"""Encode text as token ids using a pretrained ``tokenizers`` vocabulary file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rainshed.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)

# Larger blocks have more duplicate words, which are encoded only once. Encoding a block takes
# about twenty times its size in memory.
ENCODING_BLOCK_BYTES = 4 << 20
# The pre-tokenization regex of byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookup table of the bytes that can start a Unicode whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
# tiktoken's regex engine fails on runs of about a million identical characters.
_MAX_FAST_SEGMENT_LENGTH = 100_000


def default_vocabulary() -> str:
    """Return the path of the 50,257-token byte-level vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids if the tokenizer is plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    is_plain_split = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    bpe_options = (
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    has_added_words = not all(token["special"] for token in config["added_tokens"])
    if (
        model["type"] != "BPE"
        or not is_plain_split
        or config["normalizer"]
        or has_added_words
        or any(bpe_options)
    ):
        return None
    # Byte-level vocabularies map printable bytes to themselves and all other bytes to code points from 256 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    tokens = [*map(chr, printable), *map(chr, byte_decoder), *merged_tokens]
    if not model["vocab"].keys() >= set(tokens) or merged_tokens != sorted(
        merged_tokens, key=model["vocab"].get
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _decode_utf8(text: bytes) -> str:
    return text.decode("utf-8", "replace")


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return False
    return True


def _flatten_with_offsets(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    list_array = pa.array(id_lists, pa.list_(pa.uint32()))
    return list_array.flatten().to_numpy(), list_array.offsets.to_numpy().astype(
        np.int64
    )


class TokenEncoder:
    """Encodes texts as ``tokenizers`` does without special tokens, appending ``end_id`` to each text.

    Special token strings in the input are treated as ordinary text, and invalid UTF-8 is replaced with U+FFFD. The
    vocabulary file is read once on the driver and broadcast, so executors need no local copy.

    Plain byte-level BPE produces identical ids several times faster: its pre-tokenizer always splits before a space
    followed by non-whitespace, so each distinct segment of a block is encoded only once.
    """

    def __init__(self, spark: SparkSession, end_id: int, vocabulary: str | None = None):
        tokenizer = Tokenizer.from_str(
            Path(vocabulary or default_vocabulary()).read_text("utf-8")
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.id_limit = max(*tokenizer.get_vocab().values(), end_id) + 1
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._by_ranks = None
        if ranks := _byte_ranks(json.loads(tokenizer.to_str())):
            token_sizes = np.zeros(self.id_limit, np.int64)
            token_sizes[list(ranks.values())] = list(map(len, ranks))
            encoding = tiktoken.Encoding(
                "ranks",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._by_ranks = spark.sparkContext.broadcast((encoding, token_sizes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null binary texts, returning a flat array of token ids and each text's offsets into it."""
        ids, offsets = (
            self._encode_segments(texts)
            if self._by_ranks
            else self._encode_texts(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = self._tokenizer.value
        tokenizer.encode_special_tokens = True
        strings = map(_decode_utf8, texts.to_pylist())
        return _flatten_with_offsets(
            [
                tokenizer.encode(string, add_special_tokens=False).ids
                for string in strings
            ]
        )

    def _encode_segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoding, token_sizes = self._by_ranks.value
        data, text_offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & ~_MAY_BEGIN_SPACE[data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if not 0 < np.diff(boundaries).max(
            initial=0
        ) <= _MAX_FAST_SEGMENT_LENGTH or not _is_utf8(texts):
            return self._encode_texts(texts)
        segments = to_binary(data, boundaries).dictionary_encode()

        # Segments that start at a pre-tokenizer boundary are concatenated and encoded in one call. The rest occur
        # at the edges of texts and are encoded separately, because they would merge with their neighbours.
        content, offsets = from_binary(segments.dictionary)
        starts, sizes = offsets[:-1], np.diff(offsets)
        joinable = (
            (sizes > 1)
            & (content[starts] == 0x20)
            & ~_MAY_BEGIN_SPACE[content[starts + (sizes > 1)]]
        )
        bulk_ids = np.array(
            encoding.encode_ordinary(
                _decode_utf8(content[np.repeat(joinable, sizes)].tobytes())
            ),
            np.uint32,
        )
        bulk_offsets = np.searchsorted(
            lengths_to_offsets(token_sizes[bulk_ids]),
            lengths_to_offsets(sizes[joinable]),
        )
        edge_segments = segments.dictionary.filter(~joinable).to_pylist()
        edge_ids, edge_offsets = _flatten_with_offsets(
            [encoding.encode_ordinary(_decode_utf8(seg)) for seg in edge_segments]
        )

        id_starts = np.empty_like(sizes)
        id_counts = np.empty_like(sizes)
        id_starts[joinable], id_counts[joinable] = bulk_offsets[:-1], np.diff(
            bulk_offsets
        )
        id_starts[~joinable], id_counts[~joinable] = len(bulk_ids) + edge_offsets[
            :-1
        ], np.diff(edge_offsets)
        dict_indices = segments.indices.to_numpy()
        ids = np.concatenate([bulk_ids, edge_ids])[
            concat_ranges(id_starts[dict_indices], id_counts[dict_indices])
        ]
        return (
            ids,
            lengths_to_offsets(id_counts[dict_indices])[
                np.searchsorted(boundaries, text_offsets)
            ],
        )
