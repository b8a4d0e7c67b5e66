"""Column functions: time parsing independent of the session zone, text clean-up, codes."""

import datetime as dt

from pyspark.sql import functions as F

from tarmac.functions.codes import cancellation_code
from tarmac.functions.text import capitalize, one_line
from tarmac.functions.time import iso_text, local_text_to_instant, to_event_time

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(y, mo, d, h, mi, s=0, us=0):
    return int((dt.datetime(y, mo, d, h, mi, s, us, tzinfo=dt.timezone.utc) - EPOCH).total_seconds()) * 1_000_000 + us


def test_event_time_ignores_the_session_zone(spark):
    texts = ["2026-04-03T08:15:02.5", "2026-04-03T08:15:02Z", "2026-04-03T10:15:02+02:00",
             "2026-04-03T13:45:02+0530", "2026-04-03T08:15", "2026-04-03", "2026-04-03 08:15:02", None]
    expected = [micros(2026, 4, 3, 8, 15, 2) + 500000, micros(2026, 4, 3, 8, 15, 2), micros(2026, 4, 3, 8, 15, 2),
                micros(2026, 4, 3, 8, 15, 2), micros(2026, 4, 3, 8, 15), None, None, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(F.unix_micros(to_event_time(F.col("t")))).collect()]
        assert got == expected, zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_text_and_iso_round_trip(spark):
    df = spark.createDataFrame([("2026-04-03T08:15:02",), ("2026-04-03T08:15:02.123456",), ("2026-04-03T08:15Z",)],
                               "t string")
    rows = df.select(iso_text(local_text_to_instant(F.col("t"))).alias("iso")).collect()
    assert [r.iso for r in rows] == ["2026-04-03T08:15:02.000000", "2026-04-03T08:15:02.123456", None]


def test_text_functions(spark):
    df = spark.createDataFrame([("a\r\nb\nc\rd  e", "sPRINTER"), (None, "éLAN"), ("x", None)], "a string, m string")
    rows = df.select(one_line(F.col("a")).alias("a"), capitalize(F.col("m")).alias("m")).collect()
    assert [(r.a, r.m) for r in rows] == [("a, b, c, d  e", "Sprinter"), (None, "Élan"), ("x", None)]


def test_cancellation_code(spark):
    df = spark.createDataFrame([(True, 2), (True, None), (False, 1), (None, 3)], "c boolean, r long")
    assert [r[0] for r in df.select(cancellation_code(F.col("c"), F.col("r"))).collect()] == [2, None, 4, 4]


def test_event_times_with_short_offsets_and_trailing_newlines(spark):
    texts = ["2026-04-03T08:15:02+02", "2026-04-03T08:15:02Z\n", "2026-04-03T08:15:02\n", "2026-04-03T08:15:02"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.orderBy("i").select(to_event_time(F.col("t")).cast("string").alias("at")).collect()
    assert [r["at"] for r in got] == ["2026-04-03 06:15:02", None, None, "2026-04-03 08:15:02"]
