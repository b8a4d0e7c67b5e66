"""Driver ratings freed from how strict or lenient the passengers are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import inputs
from tarmac.session import checkpointed


def fair_driver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's average rating, and what it would be if all passengers were equally strict."""
    return separate_ratings(inputs.rides_table(spark, data_dir))


def separate_ratings(rides: DataFrame, weight: float = 5.0, tolerance: float = 1e-7) -> DataFrame:
    """Explains every rating as mean + driver + passenger and gives mean + driver as ``fair_rating``.

    The drivers' and passengers' values are those with the least sum of squared errors plus ``weight`` times their own
    squares, which draws drivers with few ratings towards the mean. Rides without a driver, passenger or rating are left
    out. No driver's value is off by more than ``tolerance``.

    A passenger's best value follows from the drivers' values, which leaves one linear equation per driver. These are
    solved by conjugate gradients: every step is two joins over the pairs of drivers and passengers, and only three sums
    come to the driver process. As each equation holds its own value at least ``weight`` times, the length of the
    remaining error over ``weight`` bounds what the values are still off by.
    """
    rated = rides.where("driver_id is not null and passenger_id is not null and rating is not null")
    pairs = checkpointed(rated.groupBy("driver_id", "passenger_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("stars")))
    mean = pairs.agg(F.sum("stars") / F.sum("n")).first()[0]
    if mean is None:
        return pairs.selectExpr("driver_id", "n as rated_rides", "stars as avg_rating", "stars as fair_rating")

    def through_passengers(value: Column, of: DataFrame) -> DataFrame:
        """Per driver, the sum over rides of the passengers' shrunken averages of ``value``, a column of ``of``."""
        passengers = of.groupBy("passenger_id").agg((F.sum(value) / (F.sum("n") + weight)).alias("shared"))
        return pairs.join(passengers, "passenger_id").groupBy("driver_id").agg(F.sum(F.col("n") * F.col("shared")).alias("shared"))

    excess = F.col("stars") - mean * F.col("n")
    drivers = pairs.groupBy("driver_id").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    left = excess - F.col("shared")
    state = checkpointed(drivers.join(through_passengers(excess, pairs), "driver_id").select(
        "driver_id", "n", "stars", F.lit(0.0).alias("value"), left.alias("left"), (left / (F.col("n") + weight)).alias("step")))

    scaled = F.sum(F.col("left") * F.col("left") / (F.col("n") + weight))
    size, error = state.agg(scaled, F.sqrt(F.sum(F.col("left") * F.col("left")))).first()
    while error > tolerance * weight:
        moved = pairs.join(state.select("driver_id", "step"), "driver_id")
        moved = through_passengers(F.col("n") * F.col("step"), moved)
        state = checkpointed(state.join(moved, "driver_id").withColumn(
            "effect", (F.col("n") + weight) * F.col("step") - F.col("shared")).drop("shared"))
        length = size / state.agg(F.sum(F.col("step") * F.col("effect"))).first()[0]
        state = state.withColumns({"value": F.col("value") + length * F.col("step"), "left": F.col("left") - length * F.col("effect")})
        before = size
        size, error = state.agg(scaled, F.sqrt(F.sum(F.col("left") * F.col("left")))).first()
        state = state.withColumn("step", F.col("left") / (F.col("n") + weight) + size / before * F.col("step")).drop("effect")
    return state.select("driver_id", F.col("n").alias("rated_rides"), (F.col("stars") / F.col("n")).alias("avg_rating"),
                        (mean + F.col("value")).alias("fair_rating"))
