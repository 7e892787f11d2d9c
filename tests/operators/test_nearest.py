import math
from random import Random

import pytest

from lousa.operators.nearest import join_nearest
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

ORIGINS = "origin bigint, latitude double, longitude double"
TARGETS = "target bigint, latitude double, longitude double"


def generate_locations(rng: Random, count: int) -> list[tuple]:
    """Generate worldwide points, one dense cluster, and ties near the poles and date line."""
    samplers = [
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (rng.gauss(-10, 0.01), rng.gauss(-40, 0.01)),
        lambda: (rng.choice([-90, -1, 0, 1, 89]), rng.randrange(-9, 10) % 360 - 180),
    ]
    return [(n, *map(float, rng.choice(samplers)())) for n in range(count)]


def distance_km(a: tuple, b: tuple) -> float:
    (_, lat_a, lon_a), (_, lat_b, lon_b) = a, b
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(d) / 2) for d in (lat_b - lat_a, lon_b - lon_a)
    )
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(lat_a))
        * math.cos(math.radians(lat_b))
        * sin_half_dlon**2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("n_targets", [0, 1, 200])
def test_join_nearest_matches_brute_force(spark, n_targets):
    rng = Random(n_targets)
    origins = generate_locations(rng, 300)
    targets = generate_locations(rng, n_targets)

    def find_nearest(origin):
        candidates = ((target[0], distance_km(origin, target)) for target in targets)
        return min(
            candidates, key=lambda hit: (round(hit[1], 6), hit[0]), default=(None, None)
        )

    result = join_nearest(
        make_df(spark, ORIGINS, origins), make_df(spark, TARGETS, targets), leaf_size=8
    )
    assert_same_rows(result, [(*origin, *find_nearest(origin)) for origin in origins])
