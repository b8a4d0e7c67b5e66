"""Recovers rides from messages whose numbers arrived as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.spread import spread
from tarmac.plans import inputs
from tarmac.plans.quality import failed_messages
from tarmac.plans.staging import decode_messages, stage_messages
from tarmac.schema import RIDE_COLUMNS, RIDE_FIELDS

# A number as people write it, with a decimal point or comma, and a unit that may follow a distance.
NUMBER = r"^-?[0-9]+([.,][0-9]+)?\z"
MILES = r"(?i) *mi\z"


def repair_quarantined_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rides of quarantined messages with a bad field, with numbers read from texts such as '12.3 mi' or '4,87'."""
    return repair_rides(decode_messages(spread(inputs.messages(spark, data_dir))))


def _read_number(name: str, dtype: T.DataType, text: Column) -> Column:
    """The number that ``text`` states, or NULL. Whole-number fields take only whole numbers, but ratings are truncated."""
    text = F.trim(text)
    if name == "distance_miles":
        text = F.regexp_replace(text, MILES, "")
    number = F.when(text.rlike(NUMBER), F.translate(text, ",", "."))
    if isinstance(dtype, T.DoubleType):
        return number.try_cast("double")
    fraction = r"\.[0-9]+\z" if name == "rating" else r"\.0+\z"
    return F.regexp_replace(number, fraction, "").try_cast("long")


def repair_rides(rides_raw: DataFrame) -> DataFrame:
    """One row per message of ``rides_raw`` whose first failed check is a bad field, staged and repaired.

    Only values that arrived as text are read anew. ``repaired_fields`` names these; the fields in
    ``unrepaired_fields`` hold something else, such as 'pending', and stay NULL.
    """
    bad = failed_messages(rides_raw).where("reason = 'bad_field'")
    bad = bad.withColumns({"_sent": F.from_json("rides", T.MapType(T.StringType(), T.StringType())),
                           "_json": F.try_parse_json("rides")})
    staged = stage_messages(bad, ("partition", "offset", "_sent", "_json"))
    numbers = {n: t for n, t in RIDE_FIELDS if isinstance(t, (T.LongType, T.DoubleType))}
    lost = {n: F.col(n).isNull() & F.col("_sent")[n].isNotNull() for n in RIDE_COLUMNS}

    def is_text(name: str) -> Column:
        return F.schema_of_variant(F.try_variant_get("_json", f"$.{name}", "variant")) == "STRING"

    read = {n: F.when(lost[n] & is_text(n), _read_number(n, t, F.col("_sent")[n])) for n, t in numbers.items()}
    found = staged.withColumns({"_lost": _names(lost), "_read": F.struct(*[c.alias(n) for n, c in read.items()])})
    repaired = _names({n: F.col("_read")[n].isNotNull() for n in numbers})
    values = [F.coalesce(n, F.col("_read")[n]).alias(n) if n in numbers else F.col(n) for n in RIDE_COLUMNS]
    return (found.withColumn("repaired_fields", repaired)
            .select("partition", "offset", "repaired_fields",
                    F.array_except("_lost", "repaired_fields").alias("unrepaired_fields"), *values))


def _names(conditions: dict[str, Column]) -> Column:
    """The names whose condition holds, in order."""
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in conditions.items()]))
