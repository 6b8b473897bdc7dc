"""Approximate queries checked against exact answers, and the late-dropping stream."""

import math

from pyspark.sql import functions as F

from strata.queries import campaigns, loans, movies


def test_distinct_raters_within_five_percent(spark, sf_dir):
    est = movies.distinct_raters_approx(spark, sf_dir)
    ratings = spark.read.parquet(f"{sf_dir}/ratings.parquet")
    exact = ratings.groupBy(F.col("movieId")).agg(F.countDistinct("userId").alias("n"))
    j = est.join(exact, "movieId", "full_outer")
    assert j.where(F.col("est_users").isNull() | F.col("n").isNull()).count() == 0
    assert j.where((F.col("n") == 0) != (F.col("est_users") == 0)).count() == 0
    assert j.where(F.abs(F.col("est_users") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_campaign_reach_within_five_percent(spark, sf_dir):
    est = campaigns.campaign_reach_approx(spark, sf_dir)
    exact = campaigns.campaign_daily_reach(spark, sf_dir)
    j = est.join(exact, [est.campaign_id.eqNullSafe(exact.campaign_id),
                         est.event_date.eqNullSafe(exact.event_date)], "full_outer")
    assert j.where(F.col("est_users").isNull() | F.col("users").isNull()).count() == 0
    assert j.where(F.abs(F.col("est_users") - F.col("users")) > 0.05 * F.col("users")).count() == 0


def test_loan_percentiles_within_rank_tolerance(spark, sf_dir):
    got = {r.currencyType: r for r in loans.loan_amount_percentiles_approx(spark, sf_dir).collect()}
    amounts = {}
    for r in spark.read.parquet(f"{sf_dir}/loan_txns.parquet").select(
            "currencyType", "loanAmount").collect():
        if r.loanAmount is not None:
            amounts.setdefault(r.currencyType, []).append(r.loanAmount)
    assert set(got) == set(amounts)
    for cur, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cur].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            value = getattr(got[cur], name)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_late_events_are_dropped_by_the_watermark(spark, scratch):
    from strata.operators import sinks
    from strata.streaming import jobs

    # Made-up events in three arrival files; the last holds one event far behind the rest.
    def write(i, rows):
        spark.createDataFrame(rows, "campaign_id string, event_time string, os_type string, "
                                    "place_id string, user_id string, event_type string, "
                                    "bid_price double, received_at string") \
            .coalesce(1).write.parquet(f"{scratch}/inbox/f{i}")

    write(0, [("C1", "2024-01-01T10:10:00Z", "ios", "P1", "1", "click", 1.0, "x")])
    write(1, [("C1", "2024-01-01T15:00:00Z", "ios", "P1", "1", "click", 1.0, "x")])
    write(2, [("C1", "2024-01-01T10:20:00Z", "ios", "P1", "1", "click", 1.0, "x"),
              ("C1", "2024-01-01T18:00:00Z", "ios", "P1", "1", "click", 1.0, "x")])
    write(3, [("C1", "2024-01-01T10:30:00Z", "ios", "P1", "1", "click", 1.0, "x"),
              ("C1", "2024-01-01T14:30:00Z", "ios", "P1", "1", "click", 1.0, "x")])
    out = f"{scratch}/out"
    query = jobs.start_late_dropping_hourly_counts(spark, f"{scratch}/inbox/*", f"{scratch}/ck",
                                                   out, max_files_per_trigger=1)
    rows = {(r.hour_start.hour, r["count"]) for r in sinks.read_table(spark, out).collect()}
    # A batch drops events older than the watermark left by the batch before it: the
    # 10:20 event still counts (the watermark was 08:10), the 10:30 one arrives after the
    # watermark reached 13:00 and is dropped. Hours close once the watermark (newest
    # event time minus two hours) passes their end; the 18:00 hour stays open.
    assert rows == {(10, 2), (14, 1), (15, 1)}
    dropped = sum(op.get("numRowsDroppedByWatermark", 0)
                  for p in query.recentProgress for op in p["stateOperators"])
    assert dropped == 1
