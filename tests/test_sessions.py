"""Sessionization on hand-built events, checked against a direct per-user computation."""

import datetime as dt
import random

from strata.plans.campaigns import user_sessions

T0 = dt.datetime(2024, 3, 1, 23, 0, tzinfo=dt.timezone.utc)


def _expected(rows, gap=1800):
    out = []
    by_user = {}
    for user, t, campaign in rows:
        if user is None or t is None:
            continue
        by_user.setdefault(user, []).append((t, campaign))
    for user, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        cur = [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]).total_seconds() > gap:
                out.append((user, cur))
                cur = [e]
            else:
                cur.append(e)
        out.append((user, cur))
    return sorted((u, s[0][0].replace(tzinfo=None), s[-1][0].replace(tzinfo=None), len(s),
                   len({c for _, c in s if c is not None})) for u, s in out)


def test_sessions_match_direct_computation(spark):
    m = dt.timedelta(minutes=1)
    rows = [
        (1, T0, "a"), (1, T0 + 30 * m, "b"),             # exactly 30 minutes: same session
        (1, T0 + 61 * m, "a"), (1, T0 + 61 * m, "a"),    # 31 minutes later: new session, duplicate
        (1, T0 + 85 * m, "c"), (1, T0 + 110 * m, None),  # chain across hour buckets
        (1, T0 + 300 * m, "a"),                          # after empty buckets
        (2, T0 + 59 * m, "x"), (2, T0 + 61 * m, "y"),    # straddles a bucket edge
        (3, None, "x"), (None, T0, "x"),                 # dropped rows
    ]
    rng = random.Random(7)
    t = T0
    for _ in range(300):                                 # one busy user, gaps around the limit
        t += dt.timedelta(seconds=rng.choice([60, 900, 1799, 1800, 1801, 3600, 7200]))
        rows.append((4, t, rng.choice(["p", "q", "r"])))
    df = spark.createDataFrame(rows, "user_id bigint, event_time timestamp, campaign_id string")
    want = _expected(rows)
    for bucket_seconds in (60, 600, 3600, 86400):
        got = sorted(tuple(r) for r in user_sessions(df, bucket_seconds=bucket_seconds).collect())
        assert got == want, bucket_seconds


def test_asof_lookup_matches_direct_search(spark):
    from strata.operators.asof import latest_at_or_before

    rng = random.Random(11)
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    lefts, rights = [], []
    for _ in range(400):
        k = rng.choice(["a", "b", None])
        t = base + dt.timedelta(minutes=rng.randint(0, 5000))
        (lefts if rng.random() < 0.5 else rights).append((k, t))
    lefts += [("a", None), lefts[0]]                    # NULL time and a duplicate row
    left = spark.createDataFrame(lefts, "k string, t timestamp")
    right = spark.createDataFrame(rights, "k string, t timestamp")
    for bucket in (60, 3600, 86400):
        got = sorted(((r[0], r[1], r[2]) for r in latest_at_or_before(
            left, right, ["k"], "t", "t", "m", bucket_seconds=bucket,
            max_lag_seconds=600).collect()), key=str)
        want = []
        for k, t in lefts:
            cands = [rt for rk, rt in rights if k is not None and t is not None and rk == k
                     and rt <= t and (t - rt).total_seconds() <= 600]
            m = max(cands) if cands else None
            want.append((k, t.replace(tzinfo=None) if t else None,
                         m.replace(tzinfo=None) if m else None))
        assert got == sorted(want, key=str), bucket
