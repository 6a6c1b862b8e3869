"""Exact nearest neighbour and radius matching on the sphere with grid joins.

Points are placed on a 3-D grid over their Cartesian positions (km). The
straight-line distance between two points never exceeds their great-circle
distance, so every target within great-circle distance ``s`` of a point lies
in the point's grid cell or one of its 26 neighbours, for cells of side
``s``. Targets are copied into the 27 cells around them and joined to points
on the cell key: an equi-join, never a cross product.

Nearest neighbour searches coarser and coarser grids: a point whose best
candidate at level ``s`` is within ``s`` km is settled exactly; the rest go
to the next level. The last level is wider than the Earth, so every point is
settled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverbeam.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector_km

# Cell sides (km) tried in turn; the last exceeds the Earth's diameter.
NEAREST_LEVELS_KM = (25.0, 200.0, 1600.0, 2 * EARTH_RADIUS_KM + 1.0)

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
_CELL = ["__cx", "__cy", "__cz"]


def _with_cell(df: DataFrame, lat: str, lon: str, side: float) -> DataFrame:
    x, y, z = unit_vector_km(lat, lon)
    return df.withColumns(
        {name: F.floor(c / F.lit(side)).cast("bigint") for name, c in zip(_CELL, (x, y, z))}
    )


def _spread(df: DataFrame, lat: str, lon: str, side: float) -> DataFrame:
    """Each row once per cell of the 3x3x3 block around its own cell."""
    offsets = F.array(
        *[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in _OFFSETS]
    )
    celled = _with_cell(df, lat, lon, side).withColumn("__o", F.explode(offsets))
    return celled.withColumns(
        {
            "__cx": F.col("__cx") + F.col("__o.dx"),
            "__cy": F.col("__cy") + F.col("__o.dy"),
            "__cz": F.col("__cz") + F.col("__o.dz"),
        }
    ).drop("__o")


def nearest_target(
    points: DataFrame,
    targets: DataFrame,
    target_id: str,
    target_lat: str,
    target_lon: str,
    levels: Sequence[float] = NEAREST_LEVELS_KM,
) -> DataFrame:
    """(lat, lon, target_id, distance_km) for each distinct point of ``points``.

    ``points`` has columns ``lat`` and ``lon`` in degrees. The nearest target
    by haversine distance is returned; ties go to the smallest target id.
    """
    pts = points.select("lat", "lon").distinct()
    tg = targets.select(
        F.col(target_id).alias("__tid"), F.col(target_lat).alias("__tlat"), F.col(target_lon).alias("__tlon")
    )
    settled = None
    pending = pts
    for i, side in enumerate(levels):
        last = i == len(levels) - 1
        cells = _spread(tg, "__tlat", "__tlon", side)
        probe = _with_cell(pending, "lat", "lon", side)
        cand = probe.join(cells, _CELL).select(
            "lat",
            "lon",
            "__tid",
            haversine_km("lat", "lon", "__tlat", "__tlon").alias("__d"),
        )
        best = cand.groupBy("lat", "lon").agg(
            F.min(F.struct(F.col("__d"), F.col("__tid"))).alias("__best")
        ).select("lat", "lon", F.col("__best.__tid").alias(target_id), F.col("__best.__d").alias("distance_km"))
        done = best if last else best.where(F.col("distance_km") <= F.lit(side))
        done = done.checkpoint()
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        pending = pending.join(done.select("lat", "lon"), ["lat", "lon"], "left_anti").checkpoint()
        if pending.limit(1).count() == 0:
            break
    return settled


def pairs_within(
    df: DataFrame,
    id_col: str,
    lat: str,
    lon: str,
    radius_km: float,
    block: Sequence[str] = (),
) -> DataFrame:
    """(a, b) ids with a < b, equal ``block`` keys and great-circle distance <= ``radius_km``."""
    block = list(block)
    base = df.select(F.col(id_col).alias("__id"), *block, F.col(lat).alias("__lat"), F.col(lon).alias("__lon"))
    left = _with_cell(base, "__lat", "__lon", radius_km).select(
        F.col("__id").alias("a"), *block, F.col("__lat").alias("lat_a"), F.col("__lon").alias("lon_a"), *_CELL
    )
    right = _spread(base, "__lat", "__lon", radius_km).select(
        F.col("__id").alias("b"), *block, F.col("__lat").alias("lat_b"), F.col("__lon").alias("lon_b"), *_CELL
    )
    joined = left.join(right, [*block, *_CELL]).where(F.col("a") < F.col("b"))
    dist = haversine_km("lat_a", "lon_a", "lat_b", "lon_b")
    return joined.where(dist <= F.lit(radius_km)).select("a", "b").distinct()
