"""Response times: the day-split scan equals a brute-force ordered pass."""

from __future__ import annotations

import datetime as dt
import random

from staylake.operators import conversations


def brute_force(rows):
    by_thread = {}
    for uid, thread, sender, ts in rows:
        by_thread.setdefault(thread, []).append((uid, sender, ts))
    out = {}
    for thread, msgs in by_thread.items():
        def key(m):
            t = m[2]
            parsed = dt.datetime.fromisoformat(t.replace("Z", "+00:00")) if t and t[0].isdigit() else None
            return (parsed is not None, parsed or dt.datetime.min.replace(tzinfo=dt.timezone.utc), m[0])
        msgs = sorted(msgs, key=key)
        mins = []
        for prev, cur in zip(msgs, msgs[1:]):
            if cur[1] == "AGENCY" and prev[1] == "GUEST" and key(prev)[0] and key(cur)[0]:
                mins.append(int((key(cur)[1] - key(prev)[1]).total_seconds() // 60))
        if mins:
            out[thread] = (round(sum(mins) / len(mins) + 1e-12, 2), len(mins))
    return out


def test_response_times_match_brute_force(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for t in range(6):
        n = 400 if t == 0 else rng.randint(1, 30)  # thread 0 is a hot thread spanning many days
        for i in range(n):
            ts = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 90))
            text = ts.strftime("%Y-%m-%dT%H:%M:%SZ") if rng.random() > 0.02 else "not a time"
            rows.append((f"m{t}-{i:04d}", f"t{t}", rng.choice(["GUEST", "AGENCY", "SYSTEM", None]), text))
    df = spark.createDataFrame(rows, "uid string, thread_uid string, sender_type string, "
                                     "created_utc_date_time string")
    got = {r.thread_uid: (r.avg_minutes, r.responses) for r in conversations.response_times(df).collect()}
    assert got == brute_force(rows)


def test_response_minutes_truncate(spark):
    rows = [("a", "t", "GUEST", "2024-01-01T10:05:50Z"), ("b", "t", "AGENCY", "2024-01-01T10:07:10Z"),
            ("c", "t", "GUEST", "2024-01-01T23:59:00Z"), ("d", "t", "AGENCY", "2024-01-02T00:01:59Z")]
    df = spark.createDataFrame(rows, "uid string, thread_uid string, sender_type string, "
                                     "created_utc_date_time string")
    r = conversations.response_times(df).collect()[0]
    assert (r.avg_minutes, r.responses) == (1.5, 2)


def test_bucket_width_does_not_change_pairs(spark):
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"m{i:04d}", "hot", rng.choice(["GUEST", "AGENCY"]),
             (start + dt.timedelta(seconds=rng.randint(0, 3 * 86400))).strftime("%Y-%m-%dT%H:%M:%SZ"))
            for i in range(600)]
    df = spark.createDataFrame(rows, "uid string, thread_uid string, sender_type string, "
                                     "created_utc_date_time string")
    results = {w: conversations.response_times(df, bucket_seconds=w).collect() for w in (60, 3600, 10 ** 9)}
    assert results[60] == results[3600] == results[10 ** 9]
