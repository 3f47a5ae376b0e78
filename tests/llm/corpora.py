"""Synthetic test corpora and pure Python reference implementations of basic text operations."""

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rainshed.sources.literals import create_local_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two\n\nOne two\nOne two \nOne two",
    "no\u00a0break\u2003space \x00 nul \x1c",
    "Ünï çödé 漢字 🙂🙂 ÜNÏ",
    "x" * 5_000 + " " + "x" * 5_000 + " " + "x" * 4_999 + "y",
    "12 345 !!! <|endoftext|>",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id group tile key place document row shard size score kept copies epoch offset sequence_id n_words bytes "
    "component draw cut block term rank length address payload"
).split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(rng: Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def binary(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, ...) rows, adding dummy columns to expose name collisions."""
    documents_df = create_local_df(
        spark, rows, ", ".join(["doc_id bigint, text string", *extra_columns])
    )
    return documents_df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMNS
            if name not in documents_df.columns
        }
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return (doc_id, text) rows for the texts, followed by the edge cases, a duplicate row and a null-ID row."""
    return [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, texts[1])]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
