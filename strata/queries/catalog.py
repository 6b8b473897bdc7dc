"""All jobs' tables in one database of Spark's catalog, for use by name."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.operators import catalog, commits
from strata.operators.concurrency import run_concurrently
from strata.operators.profile import profile_columns
from strata.plans import campaigns, movies
from strata.queries.loans import run_scheduled
from strata.session import configure, scratch_path
from strata.sources.files import with_lineage
from strata.sources.tables import landing_table

#: Landing table, its bronze and silver tables' names, the bronze time column, the silver stage.
STAGES = (
    ("movies", "movies_bz", "movies_sv", "ingested_date", movies.movies_silver),
    ("ratings", "ratings_bz", "ratings_sv", "ingested_date", movies.ratings_silver),
    ("tags", "tags_bz", "tags_sv", "ingested_date", movies.tags_silver),
    ("ad_events", "ad_campaign_bz", "ad_campaign_sv", "load_time", campaigns.ad_events_silver),
    ("user_profiles", "user_profile_bz", "user_profile_sv", "load_time", campaigns.profiles_silver),
    ("stores", "store_bz", "store_sv", "load_time", campaigns.stores_silver),
)


def load_catalog(spark: SparkSession, base_dir: str, database: str) -> list[str]:
    """Load all three jobs' tables into ``database`` and return the names of those whose
    rows are fixed by the deliveries, which leaves out the loan summary."""
    load_time = dt.datetime.now(dt.timezone.utc)

    def load(source: str, bronze: str, silver: str, time_column: str, stage) -> None:
        delivered = with_lineage(landing_table(spark, base_dir, source), "input_file", time_column,
                                 load_time)
        catalog.save(stage(catalog.save(delivered, database, bronze)), database, silver)

    run_concurrently({stage[0]: lambda stage=stage: load(*stage) for stage in STAGES})
    loans = run_scheduled(spark, base_dir, gold=True)
    names = {path.rsplit("/", 1)[-1]: path for path in (
        loans.ledger, loans.customers, loans.drivers, loans.loans, loans.customers_silver,
        loans.drivers_silver, loans.loans_silver, loans.features, loans.summary)}
    run_concurrently({name: lambda name=name, path=path: catalog.save(
        commits.read(spark, path, loans.fmt), database, name) for name, path in names.items()})
    del names["tbl_agg_loan_trx"]
    return [*names, *(name for stage in STAGES for name in stage[1:3])]


def catalog_full_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all tables into a new database and list them with their row counts."""
    configure(spark)
    database = f"strata_{uuid.uuid4().hex[:12]}"
    catalog.create_database(spark, database, scratch_path(spark, "catalog"))
    return catalog.row_counts(spark, database, load_catalog(spark, base_dir, database))


def landing_data_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile every column of the delivered tables, to notice broken deliveries before a load."""
    configure(spark)
    names = ("bank_customers", "risk_drivers", "loan_txns", *(stage[0] for stage in STAGES))
    return profile_columns({name: landing_table(spark, base_dir, name) for name in names})
