"""Mix sources according to target weights, using only DataFrame functions.

Each source's target is met with full epochs over its documents, followed by weighted sampling without
replacement for the remainder (Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir", 2006):
documents are sorted by exponential keys divided by their quality, and selected while their cumulative size
stays within the budget.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rainshed.llm.running_totals import with_exclusive_prefix_sums
from rainshed.llm.staging import Workspace
from rainshed.llm.words import WORD_PATTERN
from rainshed.operators.joins import join_lookup
from rainshed.sources.scratch import materialize

_LEAST_QUALITY, _GREATEST_QUALITY = 1e-30, 1e30

SourceWeights = Mapping[str | None, float] | Sequence[float]


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def prose_ratio(text_col: str = "text") -> Column:
    """Return a simple quality score: the fraction of characters that are whitespace or non-uppercase letters."""
    return 1 - try_divide(
        regexp_count(text_col, lit(r"[^a-z \p{Ll}\p{Lo}\p{M}\s]")), length(text_col)
    )


def sampling_sort_key(size: Column, quality: Column, seed: int) -> Column:
    """Return a document's log sampling key with tie-breakers. The key is hash-based, so reruns are deterministic."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", size), 12) + 0.5
    ) / 2.0**52
    quality = nanvl(quality.cast("double"), lit(0.0))
    weight = least(greatest(quality, lit(_LEAST_QUALITY)), lit(_GREATEST_QUALITY))
    return struct(
        log(-log(uniform) / weight).alias("log_key"), "doc_id", size.alias("size")
    )


def _with_weights(
    sources: DataFrame, weights: SourceWeights, workspace: Workspace
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = when(lit(False), 0.0)
        for name, value in weights.items():
            weight = weight.when(col("source.name").eqNullSafe(name), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))
    ranked = with_exclusive_prefix_sums(
        sources, [col("source")], {"rank": lit(1)}, workspace
    )
    cyclic_weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return workspace.stage(ranked.withColumn("weight", cyclic_weight).drop("rank"))


def _with_target_sizes(
    sources: DataFrame, total_share: float, max_epochs: float, workspace: Workspace
) -> DataFrame:
    """Allocate the total size by weight, redistributing the excess from capped sources (water-filling).

    Sources reach their caps in order of cap / weight. For each source, assuming all preceding sources are capped
    gives a lower bound on the size per unit weight. One of these bounds is exact, so the maximum is the true level.
    """
    cap = float(max_epochs) * col("source_size")
    weight = col("weight")
    [(total_size, total_weight)] = (
        sources.agg(F.sum("source_size"), F.sum(weight)).fillna(0).collect()
    )
    sum_cols = {"caps_before": cap, "weights_before": weight}
    ordered = with_exclusive_prefix_sums(
        sources.filter(weight > 0), [cap / weight], sum_cols, workspace
    )
    levels = try_divide(
        total_share * total_size - col("caps_before"),
        total_weight - col("weights_before"),
    )
    [(level,)] = ordered.agg(F.max(levels)).collect()
    return sources.withColumn("target", least(cap, (level or 0.0) * weight))


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row at which each source exhausts its ``budget``, with the budget remaining before that row."""
    preceding_size = F.sum("sizes").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("sizes")
    return df.withColumn("budget", col("budget") - preceding_size).filter(
        "0 <= budget AND budget < sizes"
    )


def _compute_cutoffs(
    sort_keys: DataFrame, budgets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Find the sort key at which each source's cumulative size exceeds its budget, and whether to include it.

    Sorting an entire source would run in a single task. Instead, the log key is bucketed into strata whose count
    and size grow with the square root of the source's document count, regardless of the quality scores. Prefix
    sums are computed over the strata, then over the documents in the one stratum that exhausts the budget.
    """
    stratum = floor(col("place.log_key") * sqrt("documents") / 8).alias("stratum")
    stratified = join_lookup(sort_keys, budgets, ["source"]).select(
        "source", "budget", "place", stratum
    )
    strata = stratified.groupBy("source", "stratum", "budget").agg(
        F.sum("place.size").alias("sizes")
    )
    boundary_strata = workspace.stage(
        _find_budget_boundary(strata, "stratum").drop("sizes")
    )
    candidates = join_lookup(
        stratified.drop("budget"), boundary_strata, ["source", "stratum"]
    )
    sizes_by_key = candidates.groupBy("source", "place", "budget").agg(
        F.sum("place.size").alias("sizes")
    )
    cutoffs = _find_budget_boundary(sizes_by_key, "place")
    return cutoffs.selectExpr(
        "source", "place AS cutoff", "2 * budget > sizes AS cutoff_is_taken"
    )


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    size: Column,
    quality: Column,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``total_share`` times the total ``size``.

    ``weights`` is either a mapping from ``source`` value to weight (0 if missing), or a sequence assigned
    round-robin to the sources, sorted by code point with nulls last. Each target is capped at ``max_epochs`` times
    the source's size. Texts are never truncated, so a source misses its target by at most half a document.

    Adds ``size``, ``source_size``, ``target`` (per source), ``copies`` and ``taken`` (copies times size).

    A null source is treated as a separate source. A null or negative size counts as 0, and a source of size 0 gets
    no copies. Documents with null, NaN or non-positive quality are sampled last. Rows with the same ``doc_id``
    (including null), size and quality are sampled together, as if they were one larger document.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_epochs) < 0:
        raise ValueError(
            "Give at least one weight. Weights, share and epochs must not be negative."
        )
    source = struct(
        isnull("source").alias("unnamed"), col("source").cast("string").alias("name")
    )
    sort_key = sampling_sort_key(greatest(size.cast("bigint"), lit(0)), quality, seed)
    keyed_docs = documents.select(
        struct("*").alias("document"), source.alias("source"), sort_key.alias("place")
    )

    with Workspace(documents.sparkSession, "mix") as workspace:
        sort_keys = workspace.stage(keyed_docs.drop("document"))
        sources = sort_keys.groupBy("source").agg(
            count("*").alias("documents"), F.sum("place.size").alias("source_size")
        )
        sources = _with_weights(workspace.stage(sources), weights, workspace)
        sources = _with_target_sizes(sources, total_share, max_epochs, workspace)
        sources = sources.withColumn(
            "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
        )
        budgets = sources.selectExpr(
            "source",
            "documents",
            "greatest(target - epochs * source_size, 0) AS budget",
        )
        sampling_plan = materialize(
            sources.join(
                _compute_cutoffs(sort_keys, budgets, workspace), "source", "left"
            )
        )

    is_sampled = expr("place < cutoff OR cutoff_is_taken AND place = cutoff")
    copies = col("epochs") + when(is_sampled, 1).otherwise(0)
    mixed = (
        col("document")
        .withField("size", col("place.size"))
        .withField("source_size", col("source_size"))
    )
    mixed = mixed.withField("target", col("target")).withField("copies", copies)
    mixed = mixed.withField("taken", copies * col("place.size"))
    return (
        join_lookup(keyed_docs, sampling_plan, ["source"])
        .select(mixed.alias("document"))
        .select("document.*")
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a zero-based ``epoch``."""
    selected = mixed.filter("copies > 0")
    return selected.withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    ).drop("copies")
