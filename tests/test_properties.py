"""Property checks on generated small inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.merge import upsert
from strata.plans.campaigns import events_by_gender

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(0, 6))
rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", "c"])), max_size=12)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


@SETTINGS
@given(target=rows, source=rows)
def test_upserting_twice_equals_once(spark, target, source):
    # Source keys are made unique, as a merge requires.
    seen, unique = set(), []
    for k, v in source:
        if k is None or k not in seen:
            unique.append((k, v))
            seen.add(k)
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(unique, "k int, v string")
    once = upsert(t, s, ["k"])
    twice = upsert(once, s, ["k"])
    non_null = F.col("k").isNotNull()
    assert _sorted(once.where(non_null)) == _sorted(twice.where(non_null))


events = st.lists(st.tuples(st.sampled_from(["C1", "C2"]), st.integers(0, 3),
                            st.sampled_from([1, 2, 3, None])), max_size=15)
profiles = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["f", "m", None]),
                              st.sampled_from(["x", "y"]), st.sampled_from(["i1", "i2"])),
                    max_size=8)


@SETTINGS
@given(ev=events, pr=profiles)
def test_gender_counts_equal_the_direct_form(spark, ev, pr):
    e = (spark.createDataFrame(ev, "campaign_id string, h int, user_id long")
         .withColumn("event_time", F.timestamp_seconds(F.col("h") * 3600)).drop("h"))
    p = spark.createDataFrame(pr, "user_id long, gender string, country string, category_expl string")
    p = p.withColumn("age_group", F.lit("18-24"))
    got = events_by_gender(e, p)
    joined = (e.alias("e").join(p.alias("p"), F.col("e.user_id") == F.col("p.user_id"), "left")
              .drop("category_expl").distinct())
    direct = (joined.groupBy(F.col("campaign_id"), F.to_date("event_time").alias("event_date"),
                             F.hour("event_time").alias("event_hour"), F.col("gender"))
              .agg(F.count("campaign_id").alias("count_events")))
    assert _sorted(got) == _sorted(direct)


versions = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["k1", "k2", "k3"])),
                              st.integers(0, 3), st.sampled_from(["a", "b", None])),
                    max_size=14)


@SETTINGS
@given(rows=versions)
def test_latest_per_key_equals_a_direct_pick(spark, rows):
    from strata.operators.merge import latest_per_key

    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = _sorted(latest_per_key(df, ["k"], ["t"]))
    best = {}
    for k, t, v in rows:
        if k is None:
            continue
        # Greatest time, then greatest value with NULL lowest: the order of max(struct).
        rank = (t, v is not None, v or "")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, t, v))
    want = [r for _, r in best.values()] + [r for r in rows if r[0] is None]
    assert got == sorted(want, key=lambda r: tuple((x is None, x) for x in r))
