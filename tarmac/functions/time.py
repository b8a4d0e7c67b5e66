"""Event times: ISO-8601 text to instants and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T', hours and minutes, optional seconds and
# fraction, optional zone ('Z' or a signed offset).
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
# The same without a zone, seconds required: how producers write local times.
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
_ZONE_SUFFIX = r"T.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
_NO_SECONDS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2})(?=$|Z|[+-])"

ISO_OUT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def to_event_time(text: Column) -> Column:
    """ISO-8601 date-time text as an instant.

    Text without a zone is read as UTC, text with one is converted to UTC.
    Anything else, an impossible date included, is NULL. The result does not
    depend on the session time zone.
    """
    # seconds are optional in ISO-8601; Spark's cast needs them once a zone follows
    full = F.regexp_replace(text, _NO_SECONDS, "$1:00")
    with_zone = F.when(full.rlike(_ZONE_SUFFIX), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), with_zone.try_cast("timestamp"))


def local_text_to_instant(text: Column) -> Column:
    """Zone-less ISO-8601 text (fraction optional) read as a UTC instant."""
    return F.when(text.rlike(ISO_LOCAL), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def iso_text(ts: Column) -> Column:
    """Zone-less ISO-8601 text with six fraction digits (session zone is UTC)."""
    return F.date_format(ts, ISO_OUT_FORMAT)


def add_minutes(ts: Column, minutes: Column) -> Column:
    """``ts`` plus a whole number of minutes."""
    return F.timestamp_add("MINUTE", minutes, ts)


def minutes_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in minutes as a double, to the microsecond."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros.cast("double") / F.lit(60_000_000.0)


def processing_time() -> Column:
    """The clock of the running query; one value per micro-batch."""
    return F.current_timestamp()
