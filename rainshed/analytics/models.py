"""Lightweight models of each location's weather: climate zone clustering and daily cycle regression."""

import math
from itertools import combinations_with_replacement

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    lit,
    sin,
    stddev_pop,
    struct,
)

from rainshed.functions.hours import hour_count
from rainshed.functions.utc import hour_of_day_angle
from rainshed.operators.latest import deduplicate_fact
from rainshed.sources.scratch import materialize

_CLIMATE_FEATURES = ("temperature_c", "humidity_pct", "wind_speed_kmh")
_LOCATIONS_PER_TASK = 250_000


def cluster_climates(fact: DataFrame, num_zones: int = 4, seed: int = 1) -> DataFrame:
    """Return each location's mean temperature, humidity and wind speed, plus a zone from k-means on their z-scores.

    Zones are numbered from coolest to warmest.
    """
    feature_cols = [f"avg_{measure}" for measure in _CLIMATE_FEATURES]
    averages = (
        avg(measure).alias(name)
        for measure, name in zip(_CLIMATE_FEATURES, feature_cols, strict=True)
    )
    climates = materialize(
        deduplicate_fact(fact, *_CLIMATE_FEATURES).groupBy("location_id").agg(*averages)
    )
    [global_stats] = climates.agg(
        count("*").alias("locations"),
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in feature_cols),
    ).collect()
    if not global_stats["locations"]:
        return climates.withColumn("zone_no", lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = global_stats[name]
        is_constant = stddev <= 1e-12 * abs(mean)
        return lit(0.0) if is_constant else F.round((col(name) - mean) / stddev, 9)

    # K-means samples its initial centroids by row position. Fixed partitioning and sort order, plus rounding
    # to remove floating-point noise from summation order, make the initialization reproducible.
    scaled_df = climates.withColumns(
        {f"score_{name}": standardize(name) for name in feature_cols}
    )
    partitioned_df = scaled_df.repartition(
        math.ceil(global_stats["locations"] / _LOCATIONS_PER_TASK), "location_id"
    )
    assembler = VectorAssembler(
        inputCols=[f"score_{name}" for name in feature_cols], outputCol="features"
    )
    features_df = assembler.transform(
        partitioned_df.sortWithinPartitions("location_id")
    )
    model = KMeans(k=num_zones, seed=seed, initSteps=5, maxIter=300, tol=1e-3).fit(
        features_df
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    zone_by_cluster = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *climates.columns, zone_by_cluster[col("prediction")].alias("zone_no")
    )


def fit_daily_cycles(fact: DataFrame, min_hours_of_day: int = 12) -> DataFrame:
    """Fit a per-location least-squares regression of temperature on an intercept and the UTC hour's cosine and sine.

    The fit depends only on the means and covariances of temperature (t), cosine (c) and sine (s), so a single
    aggregation is enough and the normal equations are solved in closed form.
    """
    angle = hour_of_day_angle("observed_at")
    terms = {"t": col("temperature_c"), "c": cos(angle), "s": sin(angle)}
    hourly_df = deduplicate_fact(fact, "temperature_c").withColumns(terms)
    moments = hourly_df.groupBy("location_id").agg(
        count("*").alias("row_count"),
        hour_count().alias("hours_of_day"),
        *(avg(term).alias(f"mean_{term}") for term in terms),
        *(
            covar_pop(a, b).alias(a + b)
            for a, b in combinations_with_replacement(terms, 2)
        ),
    )
    coefficients = moments.filter(col("hours_of_day") >= min_hours_of_day).selectExpr(
        "*",
        "(tc * ss - ts * cs) / (cc * ss - cs * cs) AS cos_c",
        "(ts * cc - tc * cs) / (cc * ss - cs * cs) AS sin_c",
    )
    return coefficients.selectExpr(
        "location_id",
        "row_count",
        "mean_t - cos_c * mean_c - sin_c * mean_s AS level_c",
        "cos_c",
        "sin_c",
        "sqrt(greatest(tt - cos_c * tc - sin_c * ts, 0)) AS rmse_c",
    )
