"""Where rides begin, and which ones could have been one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.time import local_text_to_instant
from tarmac.operators.broadcast import bounded_broadcast
from tarmac.plans import inputs
from tarmac.plans.analytics import COMPLETED

EARTH_RADIUS_MILES = 3958.8


def on_earth(latitude: Column, longitude: Column) -> Column:
    """Whether a place can be real: not NULL or out of range, nor the (0, 0) that devices without a fix send."""
    inside = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.coalesce(inside & ~((latitude == 0) & (longitude == 0)), F.lit(False))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in each known city pickups cluster beyond chance."""
    cities = inputs.lookups(spark, data_dir)["map_cities"].select(F.col("city_id").alias("pickup_city_id")).distinct()
    rides = inputs.rides_table(spark, data_dir).select("pickup_city_id", "pickup_latitude", "pickup_longitude")
    return hotspots(rides.join(bounded_broadcast(cities), "pickup_city_id", "left_semi"))


def hotspots(rides: DataFrame) -> DataFrame:
    """The Getis-Ord Gi* score of every cell of a hundredth of a degree in which a city has pickups.

    It compares the pickups in a cell and its neighbours with an even spread over the city's area, the rectangle around
    its pickups. ``z_score`` is NULL where all cells of the area are alike or neighbours of each other.

    Rides are counted per cell first; everything after works on cells. Sums stay whole numbers until the last division.
    """
    def cell(degrees: str) -> Column:  # in decimals, as 41.88 is a little less than 41.88 in binary
        return (F.floor(F.col(degrees).cast("decimal(38,35)"), F.lit(2)) * 100).cast("int")

    cells = (rides.where(on_earth(F.col("pickup_latitude"), F.col("pickup_longitude")))
             .groupBy("pickup_city_id", cell("pickup_latitude").alias("lat_cell"), cell("pickup_longitude").alias("lon_cell"))
             .agg(F.count(F.lit(1)).alias("rides")))
    whole = F.col("rides").cast("decimal(38,0)")
    areas = cells.groupBy("pickup_city_id").agg(
        F.min("lat_cell").alias("south"), F.max("lat_cell").alias("north"),
        F.min("lon_cell").alias("west"), F.max("lon_cell").alias("east"),
        F.sum(whole).alias("total"), F.sum((F.col("rides") * F.col("rides")).cast("decimal(38,0)")).alias("squares"))

    steps = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    around = (cells.select("*", F.inline(steps))
              .groupBy("pickup_city_id", (F.col("lat_cell") + F.col("y")).alias("lat_cell"),
                       (F.col("lon_cell") + F.col("x")).alias("lon_cell"))
              .agg(F.sum("rides").alias("nearby"), F.max(F.when((F.col("y") == 0) & (F.col("x") == 0), F.col("rides"))).alias("rides"))
              .where("rides is not null"))

    def overlap(at: str, low: str, high: str) -> Column:
        return F.least(F.col(at) + 1, F.col(high)) - F.greatest(F.col(at) - 1, F.col(low)) + 1

    n = ((F.col("north") - F.col("south") + 1).cast("long") * (F.col("east") - F.col("west") + 1)).cast("double")
    k = (overlap("lat_cell", "south", "north") * overlap("lon_cell", "west", "east")).cast("double")
    spread = (F.col("cells").cast("decimal(10,0)") * F.col("squares") - F.col("total") * F.col("total")).cast("double")
    divisor = F.sqrt(spread * F.try_divide(F.col("cells") * F.col("k") - F.col("k") * F.col("k"), F.col("cells") - 1))
    excess = F.col("cells") * F.col("nearby") - F.col("total").cast("double") * F.col("k")
    return around.join(areas, "pickup_city_id").withColumns({"cells": n, "k": k}).select(
        "pickup_city_id", "lat_cell", "lon_cell", "rides", F.try_divide(excess, divisor).alias("z_score"))


def shared_ride_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each completed ride, the other rides it could have shared a car with."""
    rides = inputs.rides_table(spark, data_dir).where(F.col("ride_status_id") == COMPLETED)
    return match_rides(rides.withColumn("pickup_at", local_text_to_instant(F.col("pickup_timestamp"))))


def match_rides(rides: DataFrame, minutes: int = 10, miles: float = 2.0) -> DataFrame:
    """How many rides start within ``minutes`` of each ride, both within ``miles`` of its pickup and of its dropoff.

    ``best_partner_id`` is the one with the least distance in all, ``gap_miles``. Rides without a pickup time or with an
    impossible place are left out. ``rides`` has one row per ride_id.

    Places are points of the sphere in three dimensions, where a cube's cells have no seams at the poles or the date
    line. Each ride lies in one cell of time, pickup and dropoff and looks into the few cells that its limits reach, so
    that every pair meets once. A cell is four limits wide: narrower ones cost copies, wider ones comparisons.
    """
    ends = ("pickup", "dropoff")
    known = rides.where("pickup_at is not null").where(
        on_earth(F.col("pickup_latitude"), F.col("pickup_longitude")) & on_earth(F.col("dropoff_latitude"), F.col("dropoff_longitude")))
    axes = {"time": (F.unix_micros("pickup_at") / 60e6, float(minutes))}
    for end in ends:
        latitude, longitude = F.radians(f"{end}_latitude"), F.radians(f"{end}_longitude")
        flat = F.cos(latitude) * EARTH_RADIUS_MILES
        for axis, value in (("x", flat * F.cos(longitude)), ("y", flat * F.sin(longitude)), ("z", F.sin(latitude) * EARTH_RADIUS_MILES)):
            axes[f"{end}_{axis}"] = value, miles
    places = [f"{end}_{side}" for end in ends for side in ("latitude", "longitude")]
    known = known.select("ride_id", "pickup_at", *places, *[value.alias(axis) for axis, (value, _) in axes.items()])

    def cell(axis: str, shift: float = 0.0) -> Column:
        limit = axes[axis][1]
        return F.floor((F.col(axis) + shift * limit) / (4 * limit))

    homes = known.select(*[cell(a).alias(f"cell_{a}") for a in axes], F.struct("ride_id", "pickup_at", *places).alias("theirs"))
    visits = known
    for axis in axes:  # a little over one limit, so that rounding loses no pair at the very limit
        visits = visits.withColumn(f"cell_{axis}", F.explode(F.sequence(cell(axis, -1.001), cell(axis, 1.001))))
    visits = visits.select(*[f"cell_{a}" for a in axes], F.struct("ride_id", "pickup_at", *places).alias("ours"))

    def distance(end: str) -> Column:
        (a, b), (c, d) = ([F.radians(f"{ride}.{end}_{side}") for side in ("latitude", "longitude")] for ride in ("ours", "theirs"))
        half = F.pow(F.sin((a - c) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((b - d) / 2), 2)
        return 2 * EARTH_RADIUS_MILES * F.asin(F.least(F.lit(1.0), F.sqrt(half)))

    apart = F.abs(F.unix_micros("ours.pickup_at") - F.unix_micros("theirs.pickup_at"))
    pairs = (visits.join(homes, [f"cell_{a}" for a in axes])
             .where((F.col("ours.ride_id") != F.col("theirs.ride_id")) & (apart <= minutes * 60_000_000))
             .select(F.col("ours.ride_id").alias("ride_id"), F.col("theirs.ride_id").alias("partner_id"),
                     *[distance(end).alias(end) for end in ends])
             .where((F.col("pickup") <= miles) & (F.col("dropoff") <= miles)))
    matches = pairs.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("partners"), F.min(F.struct((F.col("pickup") + F.col("dropoff")).alias("gap"), "partner_id")).alias("best"))
    return known.select("ride_id").join(matches, "ride_id", "left").select(
        "ride_id", F.coalesce("partners", F.lit(0)).alias("partners"), F.col("best.partner_id").alias("best_partner_id"),
        F.col("best.gap").alias("gap_miles"))
