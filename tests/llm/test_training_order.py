from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc

from rainshed.llm import queries
from rainshed.llm.feistel import FeistelPermutation
from rainshed.llm.training_order import TrainingShards, write_training_order
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation(indices)) == list(indices)
    assert list(permutation.inverse(permutation(indices))) == list(indices)


def test_different_keys_give_uncorrelated_permutations_of_large_ranges():
    indices = np.arange(20_000)
    first, second = (FeistelPermutation(10**15, key)(indices) for key in ("a", "b"))
    correlations = np.corrcoef([indices, first, np.roll(first, 1), second])
    assert np.abs(correlations - np.eye(4)).max() < 0.03 and first.max() < 10**15
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a")([5])


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    return with_edge_case_rows(
        [
            *(generate_text(rng, rng.randrange(60)) for _ in range(80)),
            generate_text(rng, 2_000),
        ]
    )


def read_shard_files(directory):
    return {path.name: path.read_bytes() for path in Path(directory).glob("*.bin")}


def test_shards_contain_all_tokens_in_permuted_sequence_order(
    spark, encoder, plain_ids, rows, tmp_path
):
    documents_df = make_documents_df(spark, rows)
    token_ids = [token for _, text in sort_rows(rows) for token in plain_ids(text)]
    token_doc_ids = [
        doc_id for doc_id, text in sort_rows(rows) for _ in plain_ids(text)
    ]
    sequences = np.array(token_ids + [2] * (-len(token_ids) % 50)).reshape(-1, 50)
    order = FeistelPermutation(len(sequences), "k").inverse(np.arange(len(sequences)))

    write_training_order(
        documents_df,
        str(tmp_path),
        encoder,
        "k",
        sequence_length=50,
        sequences_per_shard=32,
    )
    shards = TrainingShards.open(tmp_path.as_uri())
    files = read_shard_files(tmp_path)
    assert (
        len(files) > 2
        and b"".join(map(files.get, sorted(files)))
        == sequences[order].astype("<u2").tobytes()
    )
    assert np.array_equal(np.concatenate(list(shards.read(70))), sequences[order[70:]])
    expected_resumed = [
        (slot, sequences[order[slot]].astype("<u2").tobytes())
        for slot in range(70, len(order))
    ]
    assert collect_rows(shards.sequences(spark, 70)) == expected_resumed

    index = collect_rows(shards.index(spark))
    assert [row[:2] for row in index] == list(enumerate(order))
    for _, sequence_id, file_name, offset, n_tokens, checksum, doc_ids, starts in index:
        assert crc32(files[file_name][offset : offset + 100]) == checksum
        assert (
            np.repeat(doc_ids, np.diff([*starts, n_tokens])).tolist()
            == token_doc_ids[50 * sequence_id :][:50]
        )
    with pytest.raises(FileExistsError):
        write_training_order(documents_df, str(tmp_path), encoder, "k")


def test_shards_are_deterministic_across_repartitioning_and_task_retries(
    spark, encoder, rows, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This executor is lost.")

    documents_df = make_documents_df(
        spark, [*rows, (0, "another text of this id")]
    ).select("doc_id", "text")
    flaky_df = (
        documents_df.orderBy(desc("text"))
        .repartition(3)
        .mapInArrow(fail_first_attempt, documents_df.schema)
    )
    for name, source_df in (("calm", documents_df), ("troubled", flaky_df)):
        write_training_order(source_df, str(tmp_path / name), encoder, "k", 50, 200)
    assert (
        read_shard_files(tmp_path / "calm")
        == read_shard_files(tmp_path / "troubled")
        != {}
    )


def test_empty_input_produces_no_sequences(spark, encoder, tmp_path):
    shards = write_training_order(
        make_documents_df(spark, []), str(tmp_path), encoder, "k"
    )
    assert (
        list(shards.read())
        == collect_rows(shards.index(spark))
        == collect_rows(shards.sequences(spark))
        == []
    )


def test_training_order_index_covers_all_tokens(
    spark, small_snapshot, small_corpus, plain_ids
):
    index = collect_rows(
        queries.training_order_index(spark, small_snapshot), "slot", "n_tokens"
    )
    texts = small_corpus["documents"]["text"].to_pylist()
    assert [slot for slot, _ in index] == list(range(len(index)))
    assert sum(n_tokens for _, n_tokens in index) == sum(
        len(plain_ids(text)) for text in texts
    )
