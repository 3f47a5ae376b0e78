"""Connected components of members that can only match within a group, for groups of any size.

Candidate pairs are never materialized as rows. Each task processes a **tile** (a size-bounded subset of a group),
compares only members that are not yet connected, and returns a spanning forest.

1. A small group forms a single tile. An oversized group is hash-partitioned into tiles twice, with different salts,
   which connects a large cluster of similar members at a cost linear in its size.
2. If an oversized group still has several components, members that provably have no link are pruned.
3. The largest remaining component is the core. Every non-core member is compared with all others, block by block.
   No link is missed, and the extra work is proportional to the members left unresolved by the first two steps.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rainshed.llm.batches import iter_sorted_groups
from rainshed.llm.staging import Workspace
from rainshed.operators.components import connected_components

# Takes the contents of a tile's members and returns a function that tests which candidates match a given member.
MatcherFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_LINKS_PER_TASK = 500_000
_LINK_TYPE = pa.struct({"id": pa.int64(), "other": pa.int64()})


@dataclass(frozen=True)
class LinkCriteria:
    """Callbacks that determine whether two members are linked.

    ``with_content`` takes staged rows with an ``id`` and adds the ``content`` column that ``judge`` compares.
    ``hopeful`` prefilters staged members, dropping some that are guaranteed to have no link in their ``group``.
    """

    with_content: Callable[[DataFrame], DataFrame]
    judge: MatcherFactory
    hopeful: Callable[[DataFrame], DataFrame]


def _spanning_forest(
    tile: pa.RecordBatch, matcher_factory: MatcherFactory
) -> Iterator[tuple[int, int]]:
    """Compare each member flagged ``asks`` with later members of other components, yielding one link per merge."""
    labels = tile["component"].to_numpy().copy()
    if (labels == labels[0]).all():
        return
    are_linked = matcher_factory(tile["content"])
    for member in range(min(tile["asks"].true_count, len(labels) - 1)):
        label = labels[member]
        candidates = member + np.flatnonzero(labels[member:] != label)
        if not len(candidates):
            return
        for other_label in set(
            labels[candidates[are_linked(member, candidates)]].tolist()
        ):
            labels[labels == other_label] = label
            yield int(label), other_label


def _find_links_in_tiles(
    tiled_members: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Return the distinct links found in all tiles. Tile IDs are hashes; a collision only adds comparisons."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            pa.concat_batches(list(tile_batches))
            for _, tile_batches in iter_sorted_groups(batches, "tile")
        )
        for links in batched(
            (
                link
                for tile in tiles
                for link in _spanning_forest(tile, matcher_factory)
            ),
            10_000,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(links, _LINK_TYPE))

    tiles = tiled_members.select("tile", "asks", "component", "content").repartition(
        "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions("tile", desc("asks"), "component")
    return sorted_tiles.mapInArrow(find_links, "id bigint, other bigint").distinct()


def _label_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``id`` and ``component`` of every member that has a link."""
    links = workspace.stage(links)
    # Each task first contracts its own links locally, so coalesce them into fewer, larger partitions.
    stars = connected_components(
        links.coalesce(max(1, ceil(links.count() / _LINKS_PER_TASK)))
    ).toDF("id", "component")
    return stars.union(stars.selectExpr("component AS id", "component").distinct())


def _block(num_blocks_col: str, salt: Column) -> Column:
    return pmod(xxhash64("group", "id", salt), col(num_blocks_col))


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    salted = members.withColumn(
        "deal", explode(expr("if(blocks > 1, array(0, 1), array(0))"))
    )
    tile = xxhash64("group", "deal", _block("blocks", col("deal")))
    return salted.withColumns({"tile": tile, "asks": lit(True), "component": col("id")})


def _filter_unresolved_groups(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Keep members of groups with several components, adding the ``core`` and block counts inside and outside it."""
    component_sizes = members.groupBy("group", "component").agg(
        F.sum("bytes").alias("bytes")
    )
    groups = component_sizes.groupBy("group").agg(
        max_by("component", struct("bytes", "component")).alias("core"),
        F.ceil(F.max("bytes") / tile_bytes).alias("inner_blocks"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / tile_bytes).alias("outer_blocks"),
    )
    return members.join(groups.filter("outer_blocks > 0"), "group")


def _assign_non_core_tiles(members: DataFrame) -> DataFrame:
    """Assign a tile to each block pair whose first block is outside the core, setting ``asks`` on that block."""
    in_core = col("component") == col("core")
    outer_blocks = col("outer_blocks")
    block_id = when(in_core, outer_blocks + _block("inner_blocks", lit(2))).otherwise(
        _block("outer_blocks", lit(2))
    )
    partner_ids = sequence(
        lit(0),
        when(in_core, outer_blocks).otherwise(outer_blocks + col("inner_blocks")) - 1,
    )
    paired = members.withColumn("own", block_id).withColumn(
        "partner", explode(partner_ids)
    )
    tile = xxhash64("group", least("own", "partner"), greatest("own", "partner"))
    return paired.withColumns({"tile": tile, "asks": col("own") <= col("partner")})


def connect_within_groups(
    members: DataFrame, criteria: LinkCriteria, tile_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return the ``id`` and ``component`` (the component's minimum id) of each member linked to another in its group.

    ``members`` has ``group``, ``id`` and ``bytes`` (at least 1) columns; an id may be in many groups. No content
    is fetched for singleton groups.
    """
    num_blocks = F.ceil(F.sum("bytes") / tile_bytes).alias("blocks")
    groups = members.groupBy("group").agg(count("*").alias("count"), num_blocks)
    non_singletons = workspace.stage(
        members.join(groups.filter("count > 1").drop("count"), "group")
    )
    components = _label_components(
        _find_links_in_tiles(
            _assign_initial_tiles(criteria.with_content(non_singletons)), criteria.judge
        ),
        workspace,
    )

    oversized = non_singletons.filter("blocks > 1")
    if oversized.isEmpty():
        return components
    labelled = oversized.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    unresolved = workspace.stage(_filter_unresolved_groups(labelled, tile_bytes))
    if not unresolved.isEmpty():
        candidates = workspace.stage(
            criteria.hopeful(unresolved.select(labelled.columns))
        )
        unresolved = workspace.stage(_filter_unresolved_groups(candidates, tile_bytes))
    if unresolved.isEmpty():
        return components
    extra_links = _find_links_in_tiles(
        _assign_non_core_tiles(criteria.with_content(unresolved)), criteria.judge
    )
    return _label_components(
        components.filter("id <> component").union(extra_links), workspace
    )
