"""Campaign analyses over the landing ``ad_events``, ``user_profiles`` and ``stores`` tables.

Each function applies the silver transforms to the landing rows (the same code the
stored silver stage runs) and returns the analysis as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import campaigns as plan
from strata.plans import interests
from strata.session import configure
from strata.sources.tables import landing_table


def silver_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.ad_events_silver(landing_table(spark, base_dir, "ad_events"))


def silver_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.profiles_silver(landing_table(spark, base_dir, "user_profiles"))


def silver_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.stores_silver(landing_table(spark, base_dir, "stores"))


def events_by_os(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.events_by_os(silver_events(spark, base_dir))


def events_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.events_by_store(silver_events(spark, base_dir), silver_stores(spark, base_dir))


def events_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.events_by_gender(silver_events(spark, base_dir), silver_profiles(spark, base_dir))


def events_by_interest(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.events_by_interest(silver_events(spark, base_dir), silver_profiles(spark, base_dir))


def campaign_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.campaign_funnel(silver_events(spark, base_dir))


def campaign_daily_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.campaign_daily_reach(silver_events(spark, base_dir))


def campaign_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.campaign_audience_overlap(silver_events(spark, base_dir))


def campaign_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.campaign_reach_approx(silver_events(spark, base_dir))


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.user_sessions(silver_events(spark, base_dir))


def top_stores_per_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.top_stores_per_campaign(silver_events(spark, base_dir), silver_stores(spark, base_dir))


def places_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.places_audit(landing_table(spark, base_dir, "ad_events"),
                             landing_table(spark, base_dir, "stores"))


def campaign_last_touch_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.last_touch_attribution(silver_events(spark, base_dir))


def campaign_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return plan.campaign_daily_spend(silver_events(spark, base_dir))


def interest_association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return interests.association_rules(landing_table(spark, base_dir, "user_profiles"))
