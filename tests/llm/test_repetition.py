from collections import Counter
from random import Random

from rainshed.llm import equivalent_sql
from rainshed.llm.__main__ import main
from rainshed.llm.repetition import apply_quality_rules, measure_repetition
from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)

COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines dup_line_chars n_repeat_words".split()
)


def brute_force_repetition_counts(text):
    words = split_words(text)

    def find_repeated_ngram_positions(n):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        return {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        line_counts.total() - len(line_counts),
        sum(
            (count - 1) * len("".join(split_words(line)))
            for line, count in line_counts.items()
        ),
        len(find_repeated_ngram_positions(3)),
        *(
            sum(len(words[position]) for position in find_repeated_ngram_positions(n))
            for n in (2, 7)
        ),
    )


def test_counts_match_brute_force(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "é# ", "b\n", "<ccc> ", "\n"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    rows = with_edge_case_rows(
        [*texts, "a b", "c a b c", generate_text(rng, 300_000, 50)]
    )
    metrics_df = measure_repetition(make_documents_df(spark, rows), (2, 7))
    actual = collect_rows(
        metrics_df, "doc_id", *COUNT_COLUMNS, "dup_2gram_chars", "dup_7gram_chars"
    )
    assert actual == sort_rows(
        (doc_id, *brute_force_repetition_counts(text)) for doc_id, text in rows
    )


def test_each_quality_rule_rejects_independently(spark):
    def make_unique_words(count, prefix="word"):
        return " ".join(f"{prefix}{i:03d}" for i in range(count))

    cases = {
        make_unique_words(50): (False, True),
        make_unique_words(49): (True, False),
        f"{make_unique_words(25, 'a')} {make_unique_words(50, 'x' * 20)} {make_unique_words(25, 'a')}": (
            False,
            True,
        ),
        f"{make_unique_words(26, 'a')} {make_unique_words(50, 'x' * 20)} {make_unique_words(26, 'a')}": (
            True,
            False,
        ),
        f"{make_unique_words(20, 'echo')} {make_unique_words(60)} {make_unique_words(20, 'echo')}": (
            False,
            False,
        ),
        "\n".join(
            f"{'z' * 30}\n{make_unique_words(5, letter)}" for letter in "abcdefghij"
        ): (False, False),
        make_unique_words(60, "|"): (False, False),
        f"{make_unique_words(12, 'head')}\n{make_unique_words(45)}\n{make_unique_words(12, 'head')}": (
            False,
            True,
        ),
        None: (True, False),
    }
    result_df = apply_quality_rules(make_documents_df(spark, enumerate(cases)))
    assert collect_rows(result_df, "doc_id", "base_failed", "kept", "tile") == [
        (doc_id, *expected_flags, "clash")
        for doc_id, expected_flags in enumerate(cases.values())
    ]


def test_empty_input(spark):
    assert collect_rows(apply_quality_rules(make_documents_df(spark, []))) == []


def test_cli_output_matches_equivalent_sql(
    spark, small_snapshot, small_corpus, tmp_path
):
    main(
        [
            "repetition_verdicts",
            "--snapshot",
            small_snapshot,
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "verdicts"))
    assert_matches_sql(result_df, equivalent_sql.REPETITION_VERDICTS, small_corpus)
