from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rainshed.llm import queries
from rainshed.llm.mixing import (
    mix_sources,
    sampling_sort_key,
    prose_ratio,
    explode_copies,
    word_count,
)
from rainshed.llm.running_totals import with_exclusive_prefix_sums
from rainshed.llm.staging import Workspace
from rainshed.plans.physical import formatted_plan
from tests.comparing import collect_rows
from tests.llm.corpora import make_documents_df, split_words


def reference_mixing_targets(sizes, weights, total_share, max_epochs):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        remaining_budget = total_share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
    return capped


def test_mix_matches_sort_based_reference(spark):
    rng = Random(3)
    sources = ["B", "a", "b", "z", "\uffff", "🙂", None]
    rows = [
        (
            n,
            "w " * rng.randrange(40),
            rng.choice([*sources, "a", "a", "b"]),
            rng.choice([0.1, 1.0, 7.0, None]),
        )
        for n in range(3_000)
    ]
    rows += [
        rows[0],
        (None, "no id", "a", 1.0),
        (-1, None, "empty", 1.0),
        (-2, "w " * 9_000, "z", float("nan")),
    ]
    documents_df = make_documents_df(spark, rows, "source string, quality double")
    mixed_df = mix_sources(
        documents_df,
        (5, 2, 1),
        word_count(),
        col("quality"),
        total_share=1.5,
        max_epochs=2,
    )
    key = sampling_sort_key(col("size"), col("quality"), 0)["log_key"]
    actual = collect_rows(
        mixed_df.withColumn("key", key),
        "key",
        "source",
        "text",
        "size",
        "source_size",
        "target",
        "taken",
    )

    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = reference_mixing_targets(
        sizes, dict(zip(sorted_sources, (5, 2, 1) * 3)), 1.5, 2
    )
    group_sizes = Counter()
    running_totals = Counter()
    copies = {}
    for key, source, _, size, *_ in actual:
        group_sizes[source, key] += size
    for (source, key), size in sorted(group_sizes.items(), key=lambda item: item[0][1]):
        epochs, budget = divmod(targets[source], sizes[source] or 1)
        copies[source, key] = epochs + (running_totals[source] + size / 2 < budget)
        running_totals[source] += size
    assert len(actual) == len(rows) and set(copies.values()) == {0, 1, 2}
    for key, source, text, size, source_size, target, sampled_size in actual:
        assert (size, source_size, target) == (
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert sampled_size == copies[source, key] * size


def test_sampling_favors_high_quality_and_is_independent_of_partitioning(spark):
    rows = [
        (n, None, "web" if n < 4_000 else "unlisted", 1.0 + 3 * (n % 2))
        for n in range(4_010)
    ]
    documents_df = make_documents_df(spark, rows, "source string, quality double")

    def collect_sample(df):
        mixed_df = mix_sources(
            df, {"web": 1, None: 2}, lit(1), col("quality"), total_share=0.1
        )
        assert "Python" not in formatted_plan(mixed_df)
        return collect_rows(explode_copies(mixed_df), "doc_id", "epoch", "tile")

    sample = collect_sample(documents_df)
    assert (
        len(sample) == 401
        and max(sample) < (4_000,)
        and {row[1:] for row in sample} == {(0, "clash")}
    )
    assert 0.73 < sum(doc_id % 2 for doc_id, _, _ in sample) / 401 < 0.85
    assert collect_sample(documents_df.repartition(3)) == sample


def test_empty_input(spark):
    assert (
        collect_rows(
            mix_sources(
                make_documents_df(spark, [], "source string"),
                (1,),
                word_count(),
                prose_ratio(),
            )
        )
        == []
    )


def test_prefix_sums_span_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with Workspace(spark, "test") as workspace:
        totals_df = with_exclusive_prefix_sums(
            spark.range(500), [col("id")], {"before": col("id")}, workspace
        )
        assert collect_rows(totals_df) == [(n, n * (n - 1) // 2) for n in range(500)]


def test_query_meets_source_targets_within_tolerance(spark, medium_snapshot):
    by_source = queries.source_mix(spark, medium_snapshot).groupBy(
        "source", "source_size", "target"
    )
    totals = collect_rows(by_source.agg(F.sum("taken"), F.max("size"), F.max("copies")))
    assert sum(row[2] for row in totals) == pytest.approx(
        1.5 * sum(row[1] for row in totals)
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2 and copies <= 2
        for *_, target, sampled_size, max_size, copies in totals
    )
