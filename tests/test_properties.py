"""Property tests: upserts and histories equal a plain Python model for any batching of the changes."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.plans import gold
from tarmac.schema import RIDE_COLUMNS, STAGED_SCHEMA
from tarmac.streaming import gold as W
from tarmac.streaming.store import AppendTable, SnapshotTable

BASE = dt.datetime(2026, 4, 1)

# Made-up passenger changes: few passengers, times and names, so that ties and repeats occur.
change = st.fixed_dictionaries({
    "ride_id": st.sampled_from(["r1", "r2", "r3", "r4"]),
    "passenger_id": st.sampled_from(["p1", "p2", None]),
    "passenger_name": st.sampled_from(["Ana", "ANA", None]),
    "passenger_email": st.sampled_from(["a@x", "b@x"]),
    "booking_timestamp": st.sampled_from([BASE, BASE + dt.timedelta(hours=1), BASE + dt.timedelta(days=2), None]),
})
changes_and_cuts = st.lists(change, min_size=1, max_size=12).flatmap(
    lambda cs: st.tuples(st.just(cs), st.lists(st.integers(0, len(cs)), max_size=2)))


def _batches(changes, cuts):
    points = sorted(set(cuts)) + [len(changes)]
    out, start = [], 0
    for p in points:
        out.append(changes[start:p])
        start = p
    return out


def _df(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RIDE_COLUMNS) for r in rows], STAGED_SCHEMA)


def _up(v):
    """Sort key with NULL smallest."""
    return (v is not None, v if v is not None else "")


def model_latest(changes):
    best = {}
    for c in changes:
        if c["passenger_id"] is None or c["booking_timestamp"] is None:
            continue
        k = (c["booking_timestamp"], _up(c["ride_id"]), _up(c["passenger_name"]), _up(c["passenger_email"]))
        cur = best.get(c["passenger_id"])
        if cur is None or k > cur[0]:
            best[c["passenger_id"]] = (k, c)
    return sorted((p, c["passenger_name"], c["passenger_email"], None, c["booking_timestamp"])
                  for p, (_, c) in best.items())


def model_history(changes):
    reps = {}
    for c in changes:
        if c["passenger_id"] is None or c["booking_timestamp"] is None:
            continue
        k = (_up(c["ride_id"]), _up(c["passenger_name"]), _up(c["passenger_email"]))
        slot = (c["passenger_id"], c["booking_timestamp"])
        if slot not in reps or k > reps[slot][0]:
            reps[slot] = (k, c)
    out = []
    for p in sorted({s[0] for s in reps}):
        rows = sorted((t, c) for (q, t), (_, c) in reps.items() if q == p)
        starts = [(t, c) for i, (t, c) in enumerate(rows)
                  if i == 0 or (c["passenger_name"], c["passenger_email"]) !=
                  (rows[i - 1][1]["passenger_name"], rows[i - 1][1]["passenger_email"])]
        for i, (t, c) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((p, c["passenger_name"], c["passenger_email"], None, t, nxt, nxt is None))
    return sorted(out, key=str)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes_and_cuts)
def test_latest_upsert_and_history_match_the_model(spark, scratch, data):
    changes, cuts = data
    root = f"{scratch}/{abs(hash((str(changes), str(cuts))))}"
    latest = SnapshotTable(f"{root}/latest", W.PASSENGER_LATEST_SCHEMA, ["passenger_id"], buckets=3)
    hist = SnapshotTable(f"{root}/hist", W.CONTACT_SCHEMA, ["passenger_id"], buckets=3)
    latest_w = W.PassengerLatestWriter(latest, AppendTable(f"{root}/rejects", W.REJECTS_SCHEMA))
    hist_w = W.ContactHistoryWriter(hist, AppendTable(f"{root}/log", W.CONTACT_LOG_SCHEMA))
    for i, batch in enumerate(_batches(changes, cuts)):
        df = _df(spark, batch)
        latest_w(df, i)
        hist_w(df, i)
    got_latest = sorted(tuple(r) for r in latest.read(spark).select(*gold.PASSENGER_LATEST_COLUMNS).collect())
    got_hist = sorted((tuple(r) for r in hist.read(spark).collect()), key=str)
    assert got_latest == model_latest(changes)
    assert got_hist == model_history(changes)
