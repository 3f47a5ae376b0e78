"""Nearest neighbours and clustering of synthetic locations, checked against a brute-force pairwise comparison."""

import math
import random

import pytest

from rainshed.operators.chains import cluster_by_distance
from rainshed.operators.components import connected_components
from rainshed.operators.neighbours import nearest_neighbours
from rainshed.sources.literals import create_local_df
from tests.builders import location
from tests.comparing import collect_rows

type Place = tuple[float, float]


def generate_places() -> dict[str, Place]:
    rng = random.Random(8)

    def sample_near(
        latitude: float, longitude: float, degrees: float, count: int
    ) -> list[Place]:
        return [
            (
                latitude + rng.uniform(0, degrees),
                (longitude + rng.uniform(0, degrees) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    scattered = sample_near(-20, -50, 1.2, 200)
    near_date_line = sample_near(5, 179.8, 0.4, 20)
    within_a_metre = sample_near(-20, -50, 0.000_01, 30)
    identical = [(40.0, 8.0)] * 9
    near_pole = [(rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(15)] + [
        (90.0, 0.0),
        (90.0, 100.0),
    ]
    places = (
        scattered
        + near_date_line
        + within_a_metre
        + identical
        + near_pole
        + [(0.0, 0.0)]
    )
    rng.shuffle(places)
    return {f"{rng.choice('aZé')}{index}": place for index, place in enumerate(places)}


PLACES = generate_places()


def haversine_metres(first_id: str, second_id: str) -> int:
    (lat_1, lon_1), (lat_2, lon_2) = (
        map(math.radians, PLACES[name]) for name in (first_id, second_id)
    )
    lon_term = math.sin((lon_2 - lon_1) / 2) ** 2 * math.cos(lat_1) * math.cos(lat_2)
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_2 - lat_1) / 2) ** 2 + lon_term))
    )


@pytest.fixture
def locations(table):
    invalid_coordinates = {
        "no latitude": (None, 8.0),
        "too far north": (90.01, 0.0),
        "too far east": (40.0, 368.0),
    }
    rows = (
        location(name, latitude=lat, longitude=lon)
        for name, (lat, lon) in (PLACES | invalid_coordinates).items()
    )
    return table("locations", rows)


@pytest.mark.parametrize("crowd", [1_000, 4])
def test_nearest_neighbours_are_independent_of_density_threshold(locations, crowd):
    expected = []
    for name in sorted(PLACES):
        nearest = sorted(
            (haversine_metres(name, other), other) for other in PLACES if other != name
        )[:3]
        expected += [
            (name, rank, other, distance)
            for rank, (distance, other) in enumerate(nearest, start=1)
            if distance <= 25_000
        ]
    assert collect_rows(nearest_neighbours(locations, crowd=crowd)) == expected


def test_clusters_include_transitively_linked_locations(locations):
    clusters = {name: {name} for name in PLACES}
    for name in PLACES:
        merged = set().union(
            *(
                clusters[other]
                for other in PLACES
                if haversine_metres(name, other) <= 10_000
            )
        )
        clusters |= dict.fromkeys(merged, merged)
    assert len(set(map(len, clusters.values()))) > 5
    assert collect_rows(cluster_by_distance(locations)) == sorted(
        (name, min(members), len(members)) for name, members in clusters.items()
    )


def test_connected_components_merges_long_path_across_partitions(spark):
    nodes = list(range(64))
    random.Random(9).shuffle(nodes)
    edges_df = create_local_df(
        spark,
        [*zip(nodes, nodes[1:], strict=False), (100, 101), (101, 100), (7, 7)],
        "a int, b int",
    )
    expected = [(node, 0) for node in range(1, 64)] + [(101, 100)]
    assert collect_rows(connected_components(edges_df.repartition(4))) == expected
