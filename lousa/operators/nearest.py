"""Exact geospatial nearest-neighbour join, with no search radius and no cross join.

Targets are indexed in a hierarchical grid of cubic cells, each with a bounding box and one sample
target. Origins descend through the levels by equi-joins. At each level an origin prunes the cells
whose bounding box is farther than its nearest sample. Only a few cells remain, whether the origin
is in a dense area or far from any target.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lousa.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from lousa.operators.joins import lookup
from lousa.operators.ordering import first
from lousa.session import checkpoint

_AXES = "xyz"
# A cell's edge is a quarter of its parent's: 3,185 km at level 1 and about 5 cm at the last.
_SPLITS_PER_AXIS = 4
_N_LEVELS = 14
_TIE_DECIMALS = 6
_TIE_MARGIN_KM = 10.0 ** (1 - _TIE_DECIMALS)


def join_nearest(
    origins: DataFrame, targets: DataFrame, leaf_size: int = 32
) -> DataFrame:
    """Add each origin's nearest ``target`` and its ``distance_km``; null if there are no targets.

    Both sides have ``latitude`` and ``longitude`` in degrees. Distances are compared to the
    millimetre, and ties go to the smallest ``target``. The descent stops at the first level whose
    cells hold at most ``leaf_size`` distinct positions.
    """
    coord_cols = ["latitude", "longitude"]
    cartesian_cols = cartesian_km(*map(F.col, coord_cols))
    target_points = checkpoint(
        targets.groupBy(*coord_cols)
        .agg(F.min("target").alias("target"))
        .withColumns(cartesian_cols)
        .select(F.struct("*").alias("place"))
    )
    depth = _choose_tree_depth(target_points, leaf_size)

    frontier = origins.select(*coord_cols).distinct().withColumns(cartesian_cols)
    frontier = frontier.withColumn("cell", F.explode(_octants()))
    for level in range(1, depth + 1):
        frontier = _expand_frontier(
            frontier, _occupied_cells(target_points, level), coord_cols
        )

    distance = great_circle_km(
        *map(F.col, [*coord_cols, "place.latitude", "place.longitude"])
    )
    candidates = lookup(
        frontier, target_points.withColumn("cell", _cell(depth)), ["cell"]
    ).select(*coord_cols, "place.target", distance.alias("distance_km"))
    nearest = first(
        candidates, coord_cols, [F.round("distance_km", _TIE_DECIMALS), "target"]
    )
    return lookup(origins, nearest, coord_cols, "left")


def _cell(level: int | str) -> Column:
    """Return the grid cell of ``place`` at ``level``, given as a number or a column name."""
    cells_per_km = f"power({_SPLITS_PER_AXIS}, {level}) / {2 * EARTH_RADIUS_KM}D"
    indexes = (f"floor(place.{axis} * ({cells_per_km})) AS {axis}" for axis in _AXES)
    return F.expr(f"struct({', '.join(indexes)})")


def _octants() -> Column:
    """Return the eight cells of level 0, which meet at the Earth's centre."""
    corners = product((-1, 0), repeat=3)
    return F.array(
        *(F.expr(f"struct({x}L AS x, {y}L AS y, {z}L AS z)") for x, y, z in corners)
    )


def _choose_tree_depth(points: DataFrame, leaf_size: int) -> int:
    oversized_cells = (
        points.withColumn(
            "level", F.explode(F.sequence(F.lit(1), F.lit(_N_LEVELS - 1)))
        )
        .groupBy("level", _cell("level"))
        .count()
        .filter(F.col("count") > leaf_size)
    )
    return (oversized_cells.agg(F.max("level")).first()[0] or 0) + 1


def _occupied_cells(points: DataFrame, level: int) -> DataFrame:
    """Return each non-empty ``child`` at ``level`` with its parent ``cell``, bounds and sample."""
    agg_exprs = [
        F.expr(template.format(axis))
        for template in (
            "min(place.{0}) AS min_{0}",
            "max(place.{0}) AS max_{0}",
            "first(place.{0}) AS sample_{0}",
        )
        for axis in _AXES
    ]
    return points.groupBy(
        _cell(level - 1).alias("cell"), _cell(level).alias("child")
    ).agg(*agg_exprs)


def _expand_frontier(
    frontier: DataFrame, cells: DataFrame, coord_cols: list[str]
) -> DataFrame:
    """Replace each origin's cells with the child cells that may contain its nearest target.

    Euclidean (chord) distance ranks targets in the same order as great-circle distance.
    """

    def norm(component: str) -> Column:
        return F.expr(
            "hypot(hypot({}, {}), {})".format(*(component.format(a) for a in _AXES))
        )

    box_distance = norm("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
    min_sample_distance = F.min(norm("sample_{0} - {0}")).over(
        Window.partitionBy(*coord_cols)
    )
    return (
        lookup(frontier, cells, ["cell"])
        .withColumn("detour", box_distance - min_sample_distance)
        .filter(f"detour <= {_TIE_MARGIN_KM}")
        .select(*coord_cols, *_AXES, F.col("child").alias("cell"))
    )
