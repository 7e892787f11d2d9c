import math
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lousa.functions import geo, numbers, times
from tests.support.builders import apply_column_function


def test_size_mib_rounds_half_to_even(spark):
    sizes = [0, 2**18, 3 * 2**18, 5 * 2**40, None]
    assert apply_column_function(spark, numbers.size_mib, sizes, "bigint") == [
        0.0,
        0.2,
        0.8,
        5242880.0,
        None,
    ]


def test_format_count_preserves_precision(spark):
    counts = [0, 999, 12345, 2**63 - 1]
    assert apply_column_function(spark, numbers.format_count, counts, "bigint") == [
        f"{n:,}" for n in counts
    ]


def test_timestamps_are_normalized_to_utc(spark):
    local_dt = datetime(2026, 7, 8, 22, 30, tzinfo=timezone(timedelta(hours=-3)))
    row = (
        spark.range(1)
        .select(times.utc_timestamp(local_dt), times.utc_timestamp(date(2026, 7, 9)))
        .first()
    )
    assert tuple(row) == (datetime(2026, 7, 9, 1, 30), datetime(2026, 7, 9))
    assert (
        times.utc_day(local_dt)
        == times.utc_day(local_dt.astimezone(UTC))
        == date(2026, 7, 9)
    )


@pytest.mark.parametrize(
    ("positions", "degrees"),
    [((-10, -40, -10, -40), 0), ((0, 179.5, 0, -179.5), 1), ((33, 10, -33, -170), 180)],
)
def test_great_circle_km_matches_arc_length(spark, positions, degrees):
    (distance,) = (
        spark.range(1).select(geo.great_circle_km(*map(F.lit, positions))).first()
    )
    assert distance == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_KM)
