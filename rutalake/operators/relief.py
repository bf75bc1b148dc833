"""Which truck is nearest when the cargo of another one gets too warm.

Only trucks seen within the last hour count, each at its latest position.
Positions are points on the unit sphere, kept in cubes.  A search looks into
the cubes around the point first and grows them only while the nearest truck
could still lie outside, so a truck is compared with its neighbours and not
with the whole fleet.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rutalake.functions.geo import EARTH_RADIUS_KM, haversine_km
from rutalake.session import run_folder, stage

#: Reach of the first search, and how many times longer each next one is.
FIRST_KM, GROWTH = 0.5, 8
#: So many searches at most are sent to all tasks, with 16 small rows each.
FEW = 20_000
_EPOCH = "DATE '1970-01-01'"


def _hour(time: Column) -> Column:
    """Number of the hour that a zone-less time is in."""
    return F.datediff(F.to_date(time), F.expr(_EPOCH)) * 24 + F.hour(time)


def latest_positions(readings: DataFrame) -> DataFrame:
    """Rows (vehiculo, seen_at, latitud, longitud, until, hour): where each truck is known to be, and when.

    A position holds from its reading until the truck's next one, for an hour
    at most; ``until`` is NULL if there is no next one in that hour or the one
    after.  It comes once, under the hour of its reading, so what holds at a
    time is found under that time's hour and the one before.  Of readings at
    one time the highest latitude counts, then the highest longitude.
    """
    known = F.col("latitud").isNotNull() & F.col("longitud").isNotNull() & ~F.isnan("latitud") & ~F.isnan("longitud")
    points = readings.where(known).groupBy("vehiculo", F.col("timestamp").alias("seen_at")).agg(
        F.max(F.struct("latitud", "longitud")).alias("point")).withColumn("hour", _hour(F.col("seen_at")))
    following = points.groupBy("vehiculo", (F.col("hour") - 1).alias("hour")).agg(F.min("seen_at").alias("first_after"))
    in_hour = Window.partitionBy("vehiculo", "hour").orderBy("seen_at")
    held = points.withColumn("next", F.lead("seen_at").over(in_hour)).join(following, ["vehiculo", "hour"], "left")
    return held.select("vehiculo", "seen_at", "point.*", F.coalesce("next", "first_after").alias("until"), "hour")


def _holds(time: str) -> Column:
    """Whether a position holds at ``time``."""
    start = F.col(time)
    return (F.col("seen_at") <= start) & (start <= F.col("seen_at") + F.expr("INTERVAL 1 HOUR")) & (
        F.col("until").isNull() | (start < F.col("until")))


def _hours(time: str) -> list[Column]:
    """The hours whose positions can hold at ``time``."""
    return [_hour(F.col(time)), _hour(F.col(time)) - 1]


def _cube(hour: Column, latitude: str, longitude: str, size: float, shift: tuple[float, ...] = (0, 0, 0)) -> Column:
    """Hash of an hour and the cube that holds a position moved by ``shift`` edges."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    point = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return F.xxhash64(hour.cast("long"), *(F.floor(c / size + s).cast("long") for c, s in zip(point, shift, strict=True)))


def nearest_relief_truck(excursions: DataFrame, readings: DataFrame) -> DataFrame:
    """For each row (vehiculo, start_time) of ``excursions`` the nearest other truck at that time.

    ``distance_km`` is the distance between both trucks, and ``seen_at`` the
    time of the other one's reading; at equal distances the smallest code
    comes first.  All are NULL if one of both positions is unknown.
    """
    folder = run_folder(readings.sparkSession, "relief")
    positions = stage(latest_positions(readings), "positions", folder)
    answers = stage(excursions.select("vehiculo", "start_time"), "excursions", folder)
    asked = answers.withColumn("hour", F.explode(F.array(*_hours("start_time"))))
    searching = stage(asked.join(positions, ["vehiculo", "hour"]).where(_holds("start_time")).select(
        "vehiculo", "start_time", "latitud", "longitud"), "searching", folder)
    others = positions.withColumnsRenamed({"vehiculo": "relief_vehicle", "latitud": "other_lat", "longitud": "other_lon"})
    around = list(product((-0.5, 0.5), repeat=3))
    reach, found = FIRST_KM / EARTH_RADIUS_KM, []
    while left := searching.count():
        # Whatever is within reach lies in the eight cubes, two reaches long, that are nearest.
        placed = others.select("*", _cube(F.col("hour"), "other_lat", "other_lon", 2 * reach).alias("cube"))
        cubes = F.array(*(_cube(hour, "latitud", "longitud", 2 * reach, shift) for hour in _hours("start_time") for shift in around))
        near = searching.withColumn("cube", F.explode(cubes))
        near = (F.broadcast(near) if left <= FEW else near.hint("merge")).join(placed, "cube").where(
            _holds("start_time") & (F.col("vehiculo") != F.col("relief_vehicle")))
        distance = haversine_km(*map(F.col, ("latitud", "longitud", "other_lat", "other_lon")))
        best = near.groupBy("vehiculo", "start_time").agg(
            F.min(F.struct(distance.alias("distance_km"), "relief_vehicle", "seen_at")).alias("best"))
        # A reach of 2 goes through the whole sphere.
        sure = F.lit(reach >= 2) | (F.col("best.distance_km") <= reach * EARTH_RADIUS_KM * (1 - 1e-9))
        found.append(stage(best.where(sure), f"found-{len(found)}", folder))
        if reach >= 2:
            break
        searching = stage(searching.join(found[-1], ["vehiculo", "start_time"], "left_anti").select(*searching.columns),
                          f"searching-{len(found)}", folder)
        reach *= GROWTH
    if not found:
        found = [answers.limit(0).withColumn("best", F.expr("named_struct('distance_km', 0D, 'relief_vehicle', '', 'seen_at', start_time)"))]
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return answers.join(every, ["vehiculo", "start_time"], "left").select(
        "vehiculo", "start_time", "best.relief_vehicle", "best.distance_km", "best.seen_at")
