from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rainshed.llm.tokens import TokenEncoder, default_vocabulary


@pytest.fixture(scope="session")
def encoder(spark) -> TokenEncoder:
    return TokenEncoder(spark, end_id=2)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="session")
def small_corpus(small_snapshot) -> dict[str, pa.Table]:
    return {
        name: pq.read_table(Path(small_snapshot, f"{name}.parquet"))
        for name in ("documents", "pages")
    }
