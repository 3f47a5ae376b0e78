"""Single-linkage clustering of locations by distance, without enumerating every linked pair.

Grid cells are small enough that all points in a cell are linked, so each cell acts as a single node. Two
cells are linked if any pair of their points is. A cell pair is accepted if its sample points are within
the threshold, and pruned if its bounding boxes are too far apart. Only the remaining pairs have their
boxes subdivided and tested again.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, struct

from rainshed.functions.sphere import (
    bounding_box_distance,
    grid_cell,
    overlapping_grid_cells,
    chord_distance,
    chord_limit,
    has_valid_coordinates,
    build_axis_struct,
    surface_point,
)
from rainshed.operators.components import connected_components
from rainshed.operators.joins import join_lookup
from rainshed.sources.scratch import materialize

# A power of two, so that the cells of a finer grid nest exactly in those of the coarser one.
_SUBDIVISION_FACTOR = 8
# Region width in cells. Links are partitioned by region so that each task can contract them locally.
_REGION_CELLS = 64


def _build_bounding_boxes(points_df: DataFrame, cell_size: float) -> DataFrame:
    """Build one ``box`` per non-empty grid cell, with its corners, a sample point, minimum ID and point count."""
    point = col("point")
    cells_df = points_df.groupBy(grid_cell(point, cell_size).alias("cell")).agg(
        build_axis_struct(lambda axis: F.min(point[axis])).alias("low"),
        build_axis_struct(lambda axis: F.max(point[axis])).alias("high"),
        F.min(point).alias("sample"),
        F.min("location_id").alias("least_id"),
        count("*").alias("members"),
    )
    return cells_df.select(struct("*").alias("box"))


def _classify_box_pairs(pairs_df: DataFrame, threshold: float) -> DataFrame:
    """Prune box pairs that are too far apart, and flag as ``linked`` those whose samples are within the threshold."""
    first_box = col("first")
    second_box = col("second")
    candidates_df = pairs_df.filter(
        bounding_box_distance(first_box, second_box) < threshold
    )
    is_linked = chord_distance(first_box["sample"], second_box["sample"]) < threshold
    return materialize(
        candidates_df.select("link", "first", "second", is_linked.alias("linked"))
    )


def _subdivide_box_pairs(
    pairs_df: DataFrame, child_boxes_df: DataFrame, cell_size: float, threshold: float
) -> DataFrame:
    """Expand each pair into pairs of child boxes, one side at a time so that distant boxes are pruned early."""
    children_by_parent_df = child_boxes_df.select(
        grid_cell(col("box.sample"), cell_size).alias("parent"), "box"
    )

    def expand_to_children(box_col: str, df: DataFrame) -> DataFrame:
        joined_df = df.join(
            children_by_parent_df, col(f"{box_col}.cell") == col("parent")
        )
        return joined_df.withColumn(box_col, col("box")).select(
            "link", "first", "second"
        )

    candidates_df = expand_to_children("first", pairs_df).filter(
        bounding_box_distance(col("first"), col("second")) < threshold
    )
    return expand_to_children("second", candidates_df)


def _find_cell_links(
    points_df: DataFrame, boxes_df: DataFrame, cell_size: float, threshold: float
) -> DataFrame:
    """Find the cell pairs that contain a pair of linked points, identifying each cell by its minimum location ID."""
    first_box = col("first")
    probes_df = boxes_df.toDF("first").withColumn(
        "cell",
        explode(
            overlapping_grid_cells(
                first_box["low"], first_box["high"], threshold, cell_size
            )
        ),
    )
    targets_df = boxes_df.select("box.cell", col("box").alias("second"))
    link = struct(
        col("first.least_id").alias("first_id"),
        col("second.least_id").alias("second_id"),
        grid_cell(first_box["cell"], _REGION_CELLS).alias("region"),
    )
    pairs_df = _classify_box_pairs(
        probes_df.filter(col("cell") > first_box["cell"])
        .join(targets_df, "cell")
        .withColumn("link", link),
        threshold,
    )

    links_df = pairs_df.filter("linked").select("link")
    while not (
        unresolved_df := pairs_df.filter("NOT linked").join(
            links_df, "link", "left_anti"
        )
    ).isEmpty():
        pairs_df = _classify_box_pairs(
            _subdivide_box_pairs(
                unresolved_df,
                _build_bounding_boxes(points_df, cell_size / _SUBDIVISION_FACTOR),
                cell_size,
                threshold,
            ),
            threshold,
        )
        links_df = links_df.unionByName(pairs_df.filter("linked").select("link"))
        cell_size /= _SUBDIVISION_FACTOR
    return links_df.select("link.*").hint("rebalance", "region").drop("region")


def cluster_by_distance(
    locations_df: DataFrame, link_distance_m: int = 10_000
) -> DataFrame:
    """Assign each location a ``group_id``, the minimum location ID in its cluster, and a ``group_size``.

    Two locations are linked if their great-circle distance in whole metres is at most ``link_distance_m``.
    """
    threshold = chord_limit(link_distance_m)
    cell_size = 0.999 * threshold / math.sqrt(3)
    points_df = locations_df.filter(has_valid_coordinates()).select(
        "location_id", surface_point().alias("point")
    )

    boxes_df = materialize(_build_bounding_boxes(points_df, cell_size))
    components_df = connected_components(
        _find_cell_links(points_df, boxes_df, cell_size, threshold)
    )
    nodes_df = boxes_df.selectExpr(
        "box.cell", "box.least_id AS node", "box.members"
    ).join(components_df, "node", "left")
    cells_df = nodes_df.select(
        "cell", "members", coalesce("component", "node").alias("group_id")
    )
    group_sizes_df = cells_df.groupBy("group_id").agg(
        F.sum("members").alias("group_size")
    )
    labels_df = materialize(
        cells_df.join(group_sizes_df, "group_id").select(
            "cell", "group_id", "group_size"
        )
    )
    location_cells_df = points_df.select(
        "location_id", grid_cell(col("point"), cell_size).alias("cell")
    )
    return join_lookup(location_cells_df, labels_df, ["cell"]).drop("cell")
