"""Exact k-nearest-neighbour search on a sphere, at a cost independent of local point density.

A single grid join at the maximum radius would produce every pair of locations in a dense area. Instead, the
search starts at a radius where no grid cell is dense and expands iteratively, dropping each location once it
has enough neighbours. The remaining locations are in sparse areas, so only a few of them probe any given cell
in the next iteration, however dense that cell is. Locations with identical coordinates are searched as one site.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from rainshed.functions.sphere import (
    grid_cell,
    overlapping_grid_cells,
    chord_distance,
    chord_limit,
    has_valid_coordinates,
    surface_point,
    chord_to_arc_metres,
)
from rainshed.operators.joins import join_lookup
from rainshed.sources.scratch import materialize

_COORDINATE_COLUMNS = ("latitude", "longitude")
_NEAREST_FIRST = ("distance_m", "neighbour_id")
_RADIUS_GROWTH_FACTOR = 4


def _search_radii(max_distance_m: int) -> list[int]:
    """Return the search radii in whole metres, ascending from 0 to ``max_distance_m``."""
    radii = [max_distance_m]
    while radii[-1] > 0:
        radii.append(radii[-1] // _RADIUS_GROWTH_FACTOR)
    return radii[::-1]


def _cell_side(radius: int) -> float:
    """Return the cell width at which a search probes two cells along each axis."""
    return 2 * chord_limit(radius)


def _top_n_per_group(
    df: DataFrame,
    group_columns: tuple[str, ...],
    order_columns: tuple[str, ...],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows per group. For small ``n``, Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_columns).orderBy(*order_columns))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def _max_sparse_radius(candidates: DataFrame, radii: list[int], crowd: int) -> int:
    grids = [
        struct(
            lit(radius).alias("radius"),
            grid_cell(col("point"), _cell_side(radius)).alias("cell"),
        )
        for radius in radii
    ]
    cell_counts = (
        candidates.select(inline(array(*grids))).groupBy("radius", "cell").count()
    )
    dense_radii = cell_counts.filter(col("count") > crowd).select("radius").distinct()
    return max(set(radii) - {radius for (radius,) in dense_radii.collect()}, default=0)


def _search_within_radius(
    sites: DataFrame, gridded: DataFrame, radius: int, required_count: int
) -> DataFrame:
    """Return each site's ``required_count`` nearest candidates within ``radius``, marking complete lists ``settled``.

    Every site matches at least one candidate: itself, or the ``cut`` sentinel that represents it.
    """
    origin = col("origin")
    cells = overlapping_grid_cells(
        origin, origin, chord_limit(radius), _cell_side(radius)
    )
    probes = sites.select(
        *_COORDINATE_COLUMNS, surface_point().alias("origin")
    ).withColumn("cell", explode(cells))
    chord_length = when(col("cut"), 0.0).otherwise(chord_distance(origin, col("point")))
    matches = join_lookup(gridded, probes, ["cell"]).filter(
        chord_length < chord_limit(radius)
    )
    nearest = _top_n_per_group(
        matches.withColumn("distance_m", chord_to_arc_metres(chord_length)),
        _COORDINATE_COLUMNS,
        _NEAREST_FIRST,
        required_count,
    )
    return nearest.groupBy(*_COORDINATE_COLUMNS).agg(
        collect_list(struct(*_NEAREST_FIRST)).alias("nearest"),
        (count_if(~col("cut")) == required_count).alias("settled"),
    )


def _assign_grid_cells(candidates: DataFrame, radius: int, crowd: int) -> DataFrame:
    """Assign each candidate to a grid cell for the given search radius.

    At radius 0 a dense cell cannot be subdivided, but all distances tie and the lowest ids rank first.
    Each cell therefore keeps its first ``crowd`` ids and flags the next as ``cut``, a sentinel for the truncated
    rows. A site whose result includes a sentinel is not ``settled`` and is retried at the next radius, untruncated.
    """
    gridded = candidates.select(
        "neighbour_id",
        "point",
        grid_cell(col("point"), _cell_side(radius)).alias("cell"),
    )
    if radius > 0:
        return gridded.withColumn("cut", lit(False))
    truncated = _top_n_per_group(gridded, ("cell",), ("neighbour_id",), crowd + 1)
    return truncated.withColumn("cut", col("rank_no") > crowd).drop("rank_no")


def nearest_neighbours(
    locations: DataFrame, k: int = 3, max_distance_m: int = 25_000, crowd: int = 128
) -> DataFrame:
    """Return up to ``k`` other locations within ``max_distance_m`` of each location, ranked by distance, then id.

    Distances are great-circle distances in whole metres. ``crowd`` is the maximum number of candidates per
    grid cell in the first iteration; it affects performance only, never the result.
    """
    if max_distance_m < 1:
        raise ValueError("max_distance_m must be at least 1.")
    valid_locations = locations.filter(has_valid_coordinates()).select(
        "location_id", *_COORDINATE_COLUMNS
    )
    # A site's list includes its own locations, so it needs one extra entry to allow for the self-match.
    # No list can contain more than that many locations from one site, and the lowest ids rank first.
    required_count = k + 1
    top_per_site = _top_n_per_group(
        valid_locations, _COORDINATE_COLUMNS, ("location_id",), required_count
    )
    candidates = materialize(
        top_per_site.withColumnRenamed("location_id", "neighbour_id").withColumn(
            "point", surface_point()
        )
    )

    radii = _search_radii(max_distance_m)
    pending_sites = candidates.filter("rank_no = 1")
    results = []
    for radius in radii[radii.index(_max_sparse_radius(candidates, radii, crowd)) : -1]:
        matches = materialize(
            _search_within_radius(
                pending_sites,
                _assign_grid_cells(candidates, radius, crowd),
                radius,
                required_count,
            )
        )
        results.append(matches.filter("settled"))
        pending_sites = matches.filter("NOT settled")
    results.append(
        _search_within_radius(
            pending_sites,
            _assign_grid_cells(candidates, max_distance_m, crowd),
            max_distance_m,
            required_count,
        )
    )

    joined = join_lookup(
        valid_locations,
        materialize(reduce(DataFrame.unionByName, results)),
        _COORDINATE_COLUMNS,
    )
    neighbours = F.filter(
        sort_array("nearest"), lambda entry: entry["neighbour_id"] != col("location_id")
    )
    ranked = joined.select(
        "location_id", posexplode(F.slice(neighbours, 1, k)).alias("position", "entry")
    )
    return ranked.selectExpr(
        "location_id",
        "position + 1 AS rank_no",
        "entry.neighbour_id",
        "entry.distance_m",
    )
