"""Ad-campaign job: bronze and silver stages, hourly counts and campaign analyses.

Silver events carry ``user_id`` as a 64-bit integer and ``event_time`` as a UTC
timestamp; silver profiles hold one row per (user, interest); silver stores one row
per (store, place).

Plan shape: events are the large, skewed input (one campaign holds about 13% of
events, one place 5%, one user 3%). Every join to a dimension first aggregates the
events on the join key and the output groups (partial aggregation combines hot keys
inside each map task), so the join sees one row per key and group instead of one row
per event. Dimensions are joined without hints; AQE broadcasts them when their
measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parsing import iso_instant, whole_number
from strata.functions.time import utc_date, utc_hour
from strata.operators import sinks
from strata.operators.asof import latest_at_or_before
from strata.operators.concurrency import run_concurrently
from strata.operators.cooccurrence import pair_statistics
from strata.sources.files import read_json_arrays

HOURLY_KEYS = ("campaign_id", "event_date", "event_hour")
SESSION_GAP_SECONDS = 30 * 60
EVENT_TYPES = ("impression", "click", "conversion")

# --------------------------------------------------------------------------- bronze


def load_bronze(spark: SparkSession, path: str, load_time: dt.datetime, schema=None) -> DataFrame:
    """Read whole-file JSON arrays (schema inferred unless given) and stamp lineage."""
    rows = read_json_arrays(spark, path, schema, "input_file")
    return rows.withColumn("load_time", F.lit(load_time).cast("timestamp"))


# --------------------------------------------------------------------------- silver

LINEAGE = ("input_file", "load_time")


def ad_events_silver(events: DataFrame) -> DataFrame:
    """Type events: ``user_id`` to a whole number, ``event_time`` to a timestamp.

    All other delivered fields pass through; lineage columns are dropped.
    """
    return (events.withColumns({"user_id": whole_number("user_id"),
                                "event_time": iso_instant("event_time")})
            .drop(*LINEAGE))


def profiles_silver(profiles: DataFrame) -> DataFrame:
    """One row per (profile row, interest); a NULL or empty interest list gives no row."""
    return profiles.select(
        "age_group",
        F.explode("category").alias("category_expl"),
        "country",
        "gender",
        whole_number("user_id").alias("user_id"),
    )


def stores_silver(stores: DataFrame) -> DataFrame:
    """One row per (store row, listed place); a NULL or empty list gives no row."""
    return stores.select("store_name", F.explode("place_ids").alias("place_id"))


# --------------------------------------------------------------------------- helpers


def with_hour(events: DataFrame) -> DataFrame:
    """Add the UTC ``event_date`` and ``event_hour`` of ``event_time`` (NULL stays NULL)."""
    return events.withColumns({"event_date": utc_date("event_time"),
                               "event_hour": utc_hour("event_time")})


# --------------------------------------------------------------------------- hourly counts


def events_by_os(events: DataFrame) -> DataFrame:
    """Rows per (campaign, UTC date, UTC hour, exact os_type); NULLs are groups."""
    return with_hour(events).groupBy(*HOURLY_KEYS, "os_type").count()


def events_by_store(events: DataFrame, stores: DataFrame) -> DataFrame:
    """Events per (campaign, date, hour, store), matched through the event's place.

    A place listed by two stores counts once for each; unmatched or NULL places
    count under a NULL store. ``count_events`` counts non-NULL ``campaign_id``.
    """
    per_place = (with_hour(events).groupBy(*HOURLY_KEYS, "place_id")
                 .agg(F.count("campaign_id").alias("n")))
    return (per_place.join(stores.select("place_id", "store_name"), "place_id", "left")
            .groupBy(*HOURLY_KEYS, "store_name")
            .agg(F.sum("n").alias("count_events")))


def events_by_gender(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Events per (campaign, date, hour, gender), identical joined rows counted once.

    Equivalent to left-joining profiles (without the interest column), removing
    identical rows and counting: distinct events joined to distinct profile rows
    give distinct joined rows, so each side is deduplicated before the join and
    the interest fan-out never reaches the shuffle. The events are then counted
    per user and hour before meeting the profiles.
    """
    distinct_events = events.distinct()
    per_user = (with_hour(distinct_events).groupBy(*HOURLY_KEYS, "user_id")
                .agg(F.count("campaign_id").alias("n")))
    people = (profiles.select("user_id", "age_group", "country", "gender").distinct()
              .where(F.col("user_id").isNotNull()))
    return (per_user.join(people.select("user_id", "gender"), "user_id", "left")
            .groupBy(*HOURLY_KEYS, "gender")
            .agg(F.sum("n").alias("count_events")))


# --------------------------------------------------------------------------- campaign analyses


def events_by_interest(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Events per (campaign, UTC date, interest): each event counts once per distinct
    interest its user has in any profile row. Users without interests drop out."""
    per_user = (events.where(F.col("user_id").isNotNull())
                .groupBy("campaign_id", utc_date("event_time").alias("event_date"), "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    interests = (profiles.select("user_id", F.col("category_expl").alias("interest"))
                 .where(F.col("user_id").isNotNull() & F.col("interest").isNotNull())
                 .distinct())
    return (per_user.join(interests, "user_id")
            .groupBy("campaign_id", "event_date", "interest")
            .agg(F.sum("n").alias("events")))


def campaign_funnel(events: DataFrame) -> DataFrame:
    """Daily impressions, clicks, conversions and rates per campaign; resent rows once."""
    daily = (events.distinct()
             .groupBy("campaign_id", utc_date("event_time").alias("event_date"))
             .agg(*[F.count_if(F.col("event_type") == t).alias(f"{t}s") for t in EVENT_TYPES]))
    return daily.select(
        "campaign_id", "event_date", "impressions", "clicks", "conversions",
        F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")).alias("click_rate"),
        F.when(F.col("clicks") > 0, F.col("conversions") / F.col("clicks")).alias("conversion_rate"),
    )


def campaign_daily_reach(events: DataFrame) -> DataFrame:
    """Events and exact distinct users per campaign and UTC day."""
    return (events.groupBy("campaign_id", utc_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


def campaign_audience_overlap(events: DataFrame) -> DataFrame:
    """Share of common users for each two campaigns that have any (Jaccard similarity).

    Common users come from blocked matrix products, so a user who meets every campaign
    does not emit every pair of them. These need numbers for campaigns, which are 64-bit
    hashes of their ids.
    """
    audience = (events.where(F.col("user_id").isNotNull()).select("campaign_id", "user_id")
                .distinct().withColumn("campaign", F.xxhash64("campaign_id")))
    sizes = audience.groupBy("campaign", "campaign_id").agg(F.count(F.lit(1)).alias("users"))
    a, b = (sizes.select(F.col("campaign").alias(f"item_{side}"),
                         F.struct("campaign_id", "users").alias(side)) for side in "ab")
    pairs = (pair_statistics(audience.withColumn("seen", F.lit(1)), "user_id", "campaign", "seen")
             .join(a, "item_a").join(b, "item_b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "common"))
    return pairs.select(
        F.col("a.campaign_id").alias("campaign_a"), F.col("b.campaign_id").alias("campaign_b"),
        F.col("a.users").alias("users_a"), F.col("b.users").alias("users_b"),
        F.col("common").alias("common_users"),
        (F.col("common") / (F.col("a.users") + F.col("b.users") - F.col("common"))).alias("overlap"))


#: A sketch has at most 2^14 registers (1 % typical error) and far fewer for small groups.
SKETCH_BITS = 14


def campaign_reach_approx(events: DataFrame) -> DataFrame:
    """Estimated distinct users per campaign and UTC day; 0 where no user is known."""
    return (events.groupBy("campaign_id", utc_date("event_time").alias("event_date"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))),
                            F.lit(0)).cast("double").alias("est_users")))


def top_stores_per_campaign(events: DataFrame, stores: DataFrame, k: int = 3) -> DataFrame:
    """Each campaign's ``k`` stores with the most matched events (ties by store name).

    Events are counted per (campaign, place) before the join; the ranking window
    holds one row per (campaign, store name), bounded by the store directory.
    """
    per_place = events.groupBy("campaign_id", "place_id").agg(F.count(F.lit(1)).alias("n"))
    per_store = (per_place.join(stores.select("place_id", "store_name"), "place_id")
                 .groupBy("campaign_id", "store_name").agg(F.sum("n").alias("events")))
    w = Window.partitionBy("campaign_id").orderBy(F.desc("events"), F.asc("store_name"))
    return (per_store.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("campaign_id", "rank", "store_name", "events"))


def places_audit(raw_events: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Event volume and listing store rows for every place seen in events or stores."""
    event_counts = (raw_events.where(F.col("place_id").isNotNull())
                    .groupBy("place_id").agg(F.count(F.lit(1)).alias("events")))
    store_counts = (raw_stores
                    .select(F.explode(F.array_distinct("place_ids")).alias("place_id"))
                    .where(F.col("place_id").isNotNull())
                    .groupBy("place_id").agg(F.count(F.lit(1)).alias("stores")))
    return (event_counts.join(store_counts, "place_id", "full_outer")
            .select("place_id",
                    F.coalesce("events", F.lit(0)).alias("events"),
                    F.coalesce("stores", F.lit(0)).alias("stores")))


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Split each user's events into sessions separated by more than ``gap_seconds``.

    Events are sorted per (user, time bucket), never per user, so a user holding a
    large share of all events is spread over many tasks:

    1. Within a bucket, a gap above the limit starts a new partial session; partial
       sessions are aggregated (start, end, events, campaign set).
    2. Per bucket: first and last event time and the number of inner starts. A window
       over a user's buckets (one row per non-empty bucket) decides whether the
       bucket's first partial session continues the previous bucket's last one and
       how many sessions started before the bucket.
    3. Partial sessions get global session numbers and are merged.
    """
    gap = gap_seconds * 1_000_000
    ev = (events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
          .select("user_id", "event_time", "campaign_id",
                  F.unix_micros("event_time").alias("ts"))
          .withColumn("bucket", F.floor(F.col("ts") / F.lit(bucket_seconds * 1_000_000))))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("ts")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = ev.withColumn(
        "inner_start",
        F.coalesce((F.col("ts") - F.lag("ts").over(in_bucket) > F.lit(gap)).cast("int"),
                   F.lit(0)))
    numbered = flagged.withColumn("local", F.sum("inner_start").over(running))
    partial = (numbered.groupBy("user_id", "bucket", "local", "campaign_id")
               .agg(F.min("ts").alias("p_start"), F.max("ts").alias("p_end"),
                    F.min("event_time").alias("session_start"),
                    F.max("event_time").alias("session_end"),
                    F.count(F.lit(1)).alias("events")))
    buckets = (partial.groupBy("user_id", "bucket")
               .agg(F.min("p_start").alias("first_ts"), F.max("p_end").alias("last_ts"),
                    F.max("local").alias("inner_starts")))
    by_bucket = Window.partitionBy("user_id").orderBy("bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("last_ts").over(by_bucket)
    starts = buckets.withColumn(
        "first_starts",
        F.when(prev_last.isNull() | (F.col("first_ts") - prev_last > F.lit(gap)), 1).otherwise(0))
    offsets = starts.select(
        "user_id", "bucket", "first_starts",
        F.coalesce(F.sum(F.col("first_starts") + F.col("inner_starts")).over(before), F.lit(0))
        .alias("offset"))
    whole = (F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
             F.sum("events").alias("events"))
    return (partial.join(offsets, ["user_id", "bucket"])
            .withColumn("session", F.col("offset") + F.col("first_starts") + F.col("local"))
            .groupBy("user_id", "session", "campaign_id").agg(*whole)
            .groupBy("user_id", "session").agg(*whole, F.count("campaign_id").alias("campaigns"))
            .drop("session"))


def campaign_daily_spend(events: DataFrame) -> DataFrame:
    """Daily bid spend per campaign and event type: events, priced events, total and mean
    bid price, and the share of events without a price."""
    return (events.groupBy("campaign_id", utc_date("event_time").alias("event_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count("bid_price").alias("priced_events"),
                 F.sum("bid_price").alias("total_bid"),
                 F.avg("bid_price").alias("mean_bid"))
            .withColumn("unpriced_share",
                        1 - F.col("priced_events") / F.col("events")))


ATTRIBUTION_WINDOW_SECONDS = 7 * 86_400


def last_touch_attribution(events: DataFrame,
                           window_seconds: int = ATTRIBUTION_WINDOW_SECONDS) -> DataFrame:
    """Attribute each conversion to the user's latest click on the same campaign at or
    before it, within ``window_seconds``; ``click_time`` is NULL when there is none.

    Every conversion row is kept (resent rows included). The lookup is an as-of join
    over (campaign, user) keys, bucketed by day so that a very active user is spread
    over many tasks.
    """
    conversions = (events.where(F.col("event_type") == "conversion")
                   .select("campaign_id", "user_id", F.col("event_time").alias("conversion_time")))
    clicks = events.where(F.col("event_type") == "click").select("campaign_id", "user_id",
                                                                 "event_time")
    matched = latest_at_or_before(conversions, clicks, ["campaign_id", "user_id"],
                                  "conversion_time", "event_time", "click_time",
                                  max_lag_seconds=window_seconds)
    return matched.withColumn("attributed", F.col("click_time").isNotNull())


# --------------------------------------------------------------------------- full run


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def run_campaign_job(spark: SparkSession, events_path: str, profiles_path: str,
                     stores_path: str, root: str, load_time: dt.datetime,
                     fmt: str = "parquet", schemas: dict | None = None) -> dict[str, str]:
    """Reload the three JSON deliveries into bronze, rewrite silver, store the counts.

    Tables go below ``root``: ``ad_campaign_bz``, ``user_profile_bz``, ``store_bz``, the
    silver tables ``ad_campaign_sv``, ``user_profile_sv``, ``store_sv`` and the three
    hourly counts. Returns the path of every written table by name. ``schemas`` may give
    the JSON schema per stage (``ad_campaign``, ``user_profile``, ``store``) to skip the
    inference pass; without it, unknown delivered fields are kept.
    """
    stages = {"ad_campaign": (events_path, ad_events_silver),
              "user_profile": (profiles_path, profiles_silver),
              "store": (stores_path, stores_silver)}
    paths: dict[str, str] = {}
    for name in stages:
        paths[f"{name}_bz"] = table_path(root, f"{name}_bz")
        paths[f"{name}_sv"] = table_path(root, f"{name}_sv")

    def load(name: str) -> None:
        path, silver = stages[name]
        schema = (schemas or {}).get(name)
        sinks.overwrite(load_bronze(spark, path, load_time, schema), paths[f"{name}_bz"], fmt)
        sinks.overwrite(silver(sinks.read_table(spark, paths[f"{name}_bz"], fmt)),
                        paths[f"{name}_sv"], fmt)

    run_concurrently({name: (lambda n=name: load(n)) for name in stages})
    events = sinks.read_table(spark, paths["ad_campaign_sv"], fmt)
    profiles = sinks.read_table(spark, paths["user_profile_sv"], fmt)
    stores = sinks.read_table(spark, paths["store_sv"], fmt)
    results = {"events_by_os": events_by_os(events),
               "events_by_store": events_by_store(events, stores),
               "events_by_gender": events_by_gender(events, profiles)}
    for name in results:
        paths[name] = table_path(root, name)
    run_concurrently({name: (lambda n=name: sinks.overwrite(results[n], paths[n], fmt))
                      for name in results})
    return paths
