import datetime as dt
import random

from stockyard.operators.sessions import sessions_of


def brute(rows, gap):
    out = []
    for sid in sorted({r[0] for r in rows}):
        times = sorted(t for s, t, _ in rows if s == sid)
        start = prev = None
        n = 0
        for t in times:
            if prev is None or (t - prev).total_seconds() > gap:
                if start is not None:
                    out.append((sid, start, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((sid, start, n))
    return sorted(out)


def test_sessions_split_across_partitions(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 12, 1)
    rows = []
    # One stock with most of the rows, so its sessions cross partition edges.
    for i in range(3000):
        rows.append((1, t0 + dt.timedelta(seconds=rnd.randint(0, 10 * 86400)), rnd.choice([200, 429])))
    for sid in range(2, 40):
        for i in range(rnd.randint(1, 30)):
            rows.append((sid, t0 + dt.timedelta(seconds=rnd.randint(0, 86400)), 200))
    rows.append((2, t0, 404))
    rows.append((2, t0 + dt.timedelta(minutes=30), 404))
    df = spark.createDataFrame(rows, "stock_id BIGINT, fetched_at TIMESTAMP_NTZ, status INT")
    for parts in (1, 7, 16):
        got = sorted((r.stock_id, r.session_start, r.n_attempts) for r in sessions_of(df, 1800, parts).collect())
        assert got == brute(rows, 1800)
