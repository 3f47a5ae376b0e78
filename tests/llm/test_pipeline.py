from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rainshed.llm.staging import Workspace
from tests.comparing import collect_rows, collect_values
from tests.llm.corpora import make_documents_df, with_edge_case_rows

COLUMNS = "lang string, source string"


def generate_text_from_alphabet(rng, alphabet, num_words=80):
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def test_each_stage_produces_expected_rows(spark, plain_ids):
    rng = Random(11)
    rows = [
        (
            n,
            generate_text_from_alphabet(rng, "aeiklmn" if n % 2 else "ourstvw"),
            "ab"[n % 2],
            "xyz"[n % 3],
        )
        for n in range(30)
    ]
    valid_edge_cases = [
        (30, generate_text_from_alphabet(rng, "aeiklmn", 3_000), None, None),
        (None, generate_text_from_alphabet(rng, "aeiklmn"), "b", "x"),
    ]
    unknown_language = [
        (40, None, "a", "x"),
        (41, "", "a", "x"),
        (42, "1 2 3 " * 40, None, "x"),
        (43, "漢字 " * 80, None, "x"),
    ]
    low_quality = [
        (50, generate_text_from_alphabet(rng, "ourstvw", 20), "a", "x"),
        (51, "rust town " * 60, "a", "x"),
    ]
    duplicates = [rows[0], (60, *rows[1][1:]), (61, f"{rows[2][1]} worst", "a", "y")]
    all_rows = rows + valid_edge_cases + unknown_language + low_quality + duplicates
    documents_df = make_documents_df(spark, all_rows, COLUMNS)
    id_counts = {}

    with Workspace(spark, "test") as workspace:
        for name, stage in corpus_pipeline.STAGES[:-1]:
            input_df, documents_df = documents_df, workspace.stage(
                stage(spark, documents_df, "")
            )
            assert documents_df.dtypes == input_df.dtypes and set(
                collect_rows(documents_df)
            ) <= set(collect_rows(input_df))
            id_counts[name] = Counter(collect_values(documents_df, "doc_id"))
        pieces = collect_rows(
            corpus_pipeline.pack_sequences(spark, documents_df, ""), "doc_id", "length"
        )

    assert id_counts["language_id"] == Counter(
        row[0] for row in rows + valid_edge_cases + low_quality + duplicates
    )
    assert id_counts["quality_rules"] == Counter(
        row[0] for row in rows + valid_edge_cases + duplicates
    )
    assert id_counts["near_dedup"] == Counter(row[0] for row in rows + valid_edge_cases)
    assert set(id_counts["source_mixing"].values()) == {1, 2}
    texts = {doc_id: text for doc_id, text, _, _ in all_rows}
    token_counts = Counter()
    for doc_id, length in pieces:
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: count * len(plain_ids(texts[doc_id]))
        for doc_id, count in id_counts["source_mixing"].items()
    }


def test_language_filter_without_labeled_text_drops_only_texts_without_letters(spark):
    documents_df = make_documents_df(
        spark,
        [(1, "été", None, None), (2, "1 2", None, None), (3, None, "a", None)],
        COLUMNS,
    )
    assert collect_values(
        corpus_pipeline.keep_known_languages(spark, documents_df, ""), "doc_id"
    ) == [1]


@pytest.mark.parametrize(("stage", "rows"), [(1, 4), (2, 12), (3, None), (4, None)])
def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, stage, rows):
    texts = [generate_text_from_alphabet(Random(seed), "abcdefg") for seed in (1, 2)]
    documents_df = make_documents_df(
        spark, [(*row, None, None) for row in with_edge_case_rows(texts)], COLUMNS
    )
    doc_ids = collect_values(
        corpus_pipeline.STAGES[stage][1](spark, documents_df, ""), "doc_id"
    )
    assert (
        len(doc_ids) == rows
        if rows
        else set(doc_ids) == set(collect_values(documents_df, "doc_id"))
    )


def test_empty_input(spark, small_corpus, tmp_path):
    pq.write_table(small_corpus["documents"][:0], tmp_path / "documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_pipeline_packs_snapshot_into_nearly_full_sequences(spark, small_snapshot):
    sequences_df = (
        corpus_pipeline.run(spark, small_snapshot).groupBy("sequence_id").sum("length")
    )
    sizes = collect_values(sequences_df, "sum(length)")
    assert max(sizes) == 1024 and sum(sizes) > 0.97 * 1024 * len(sizes)
