"""Positions against named circular zones: who is inside, who came and went, who is nearest.

Positions and zones meet in cubic cells of a grid laid through the unit sphere,
so the 180° meridian and the poles need no special case. A zone is listed in the
cells of a size that suits its radius, eight at most, and a position in its own cell of
each size in use. Spark joins the two by cell; the exact distance decides.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.geo import EARTH_RADIUS_KM, haversine_km, on_earth
from fleetflow.operators.movement import EVENT_ORDER, steps
from fleetflow.operators.sequence import RANGE, ranged, running_sum
from fleetflow.session import saved

#: Cells have edges of 2**-level of the Earth's radius. The largest hold the whole Earth, the smallest measure six metres.
LEVELS = range(-2, 21, 2)
CELL = ["level", "x", "y", "z"]


def usable_zones(zones: DataFrame) -> DataFrame:
    """Zones placed on Earth with a finite radius of 0 or more."""
    return zones.where(on_earth(F.col("latitude"), F.col("longitude")) & (F.col("radius_km") >= 0)
                       & (F.col("radius_km") < float("inf")))


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def cell(level: Column, latitude: Column, longitude: Column) -> list[Column]:
    """The cell of a position at a level."""
    return [F.floor(v * F.pow(F.lit(2.0), level)).cast("int").alias(c) for c, v in unit_vector(latitude, longitude).items()]


def zone_cells(zones: DataFrame) -> DataFrame:
    """``zones`` (latitude, longitude, radius_km) once for each cell that the zone may reach into."""
    # A circle on the ground reaches as far through the Earth as its chord; the margin covers rounding.
    reach = 2 * F.sin(F.least(F.col("radius_km") / (2 * EARTH_RADIUS_KM), F.lit(math.pi / 2))) * (1 + 1e-9) + 1e-9
    fits = [F.when(F.col("_reach") * 2.0 ** (level + 1) <= 1, level) for level in reversed(LEVELS)]
    placed = zones.withColumn("_reach", reach).withColumn("level", F.coalesce(*fits, F.lit(LEVELS[0])))
    for c, v in unit_vector(F.col("latitude"), F.col("longitude")).items():
        edge = [F.floor((v + side * F.col("_reach")) * F.pow(F.lit(2.0), "level")).cast("int") for side in (-1, 1)]
        placed = placed.withColumn(c, F.explode(F.sequence(*edge)))
    return placed.drop("_reach")


def in_zones(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Each position (latitude, longitude and any other columns) with each of the ``zones`` it lies in.

    Adds ``zone``, a struct of the zone's columns, and ``distance_km`` from its centre. A zone holds
    the positions at most radius_km away.
    """
    cells = zone_cells(zones).select(*CELL, F.struct(*zones.columns).alias("zone"))
    # No more than the few levels that LEVELS has.
    used = [r.level for r in cells.select("level").distinct().collect()]
    here = positions.select("*", F.explode(F.array(*map(F.lit, used)) if used else F.array().cast("array<int>")).alias("level"))
    here = here.select("*", *cell(F.col("level"), F.col("latitude"), F.col("longitude")))
    away = haversine_km(F.col("latitude"), F.col("longitude"), F.col("zone.latitude"), F.col("zone.longitude"))
    return (here.join(cells, CELL).withColumn("distance_km", away)
            .where(F.col("distance_km") <= F.col("zone.radius_km")).drop(*CELL))


def reading_zones(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """One row for each valid reading and zone it lies in."""
    return in_zones(valid, usable_zones(zones)).select(
        "part", "msg_offset", "pos", "deviceid", "event_time", F.col("zone.zone_id").alias("zone_id"), F.col("zone.name").alias("zone_name"))


def entries_and_exits(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """When each device came into each zone and left it.

    A reading inside a zone is an entry if the device's reading before it was outside or
    there was none; a reading outside is an exit if the one before was inside. Each
    reading therefore asks for the zones around its own position and around the one before, and
    keeps those that hold only one of the two.
    """
    moved = steps(valid)
    now, before = F.struct("latitude", "longitude"), F.struct(F.col("prev_latitude").alias("latitude"), F.col("prev_longitude").alias("longitude"))
    sides = F.array(F.struct(F.lit("entry").alias("event"), now.alias("at"), before.alias("other")),
                    F.struct(F.lit("exit").alias("event"), before.alias("at"), now.alias("other")))
    asked = moved.select("deviceid", "event_time", "part", "msg_offset", "pos", F.inline(sides)).select(
        "*", "at.latitude", "at.longitude").where("latitude is not null")
    elsewhere = haversine_km(F.col("other.latitude"), F.col("other.longitude"), F.col("zone.latitude"), F.col("zone.longitude"))
    return (in_zones(asked, usable_zones(zones))
            .where(F.col("other.latitude").isNull() | (elsewhere > F.col("zone.radius_km")))
            .select("deviceid", F.col("zone.zone_id").alias("zone_id"), "event", "event_time", "part", "msg_offset", "pos"))


def peak_occupancy(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """The most devices that were in each zone at the same time, and when that was first so.

    A device is in a zone from its entry until just before its exit, or up to and with its last reading.
    The readings are written once, for the moves and for each device's last one.
    """
    valid = saved(valid, "valid-readings")
    moves = saved(entries_and_exits(valid, zones), "zone-moves")
    change = F.when(F.col("event") == "entry", 1).otherwise(-1)
    # Instants are doubled, to leave room for the moment just after a last reading.
    passing = moves.select("zone_id", (F.unix_micros("event_time") * 2).alias("at"), change.alias("change"))
    last = valid.groupBy("deviceid").agg((F.unix_micros(F.max("event_time")) * 2 + 1).alias("at"))
    staying = (moves.groupBy("deviceid", "zone_id").agg(F.sum(change).alias("inside")).where("inside > 0")
               .join(last, "deviceid").select("zone_id", "at", F.lit(-1).alias("change")))
    changes = passing.union(staying).groupBy("zone_id", "at").agg(F.sum("change").alias("change"))
    counted = running_sum(ranged(changes, "zone_id", ["at"]), "zone_id", ["at"], F.col(RANGE), "change", "devices")
    return (counted.groupBy("zone_id").agg(F.max(F.struct("devices", -F.col("at"))).alias("peak")).where("peak.devices > 0")
            .select("zone_id", F.col("peak.devices").alias("peak_devices"), F.timestamp_micros((-F.col("peak.col2") / 2).cast("long")).alias("peak_at")))


def nearest_devices(positions: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` devices nearest to each zone's centre: zone_id, rank, deviceid, distance_km; ties to the smaller id.

    The smallest cell around a centre that holds ``k`` devices gives a circle that is certain to
    hold the ``k`` nearest. Only devices in that circle are measured and ranked.
    """
    centres = zones.where(on_earth(F.col("latitude"), F.col("longitude"))).select("zone_id", "latitude", "longitude")
    positions = positions.select("deviceid", "latitude", "longitude")

    def celled(df: DataFrame) -> DataFrame:
        return df.select("*", F.explode(F.array(*map(F.lit, LEVELS))).alias("level")).select("*", *cell(F.col("level"), F.col("latitude"), F.col("longitude")))

    full = celled(positions).groupBy(*CELL).agg(F.count(F.lit(1)).alias("devices")).where(F.col("devices") >= k)
    finest = celled(centres).join(full, CELL).groupBy("zone_id").agg(F.max("level").alias("level"))
    # Two points of a cell are at most its diagonal apart, through the Earth.
    diagonal = F.least(F.pow(F.lit(2.0), -F.col("level")) * math.sqrt(3) / 2, F.lit(1.0))
    circles = centres.join(finest, "zone_id", "left").withColumn("radius_km", F.coalesce(
        F.asin(diagonal) * (2 * EARTH_RADIUS_KM * (1 + 1e-9)) + 1e-6, F.lit(4 * EARTH_RADIUS_KM))).drop("level")
    order = Window.partitionBy("zone_id").orderBy("distance_km", "deviceid")
    return (in_zones(positions, circles).select(F.col("zone.zone_id").alias("zone_id"), "deviceid", "distance_km")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("zone_id", "rank", "deviceid", "distance_km"))
