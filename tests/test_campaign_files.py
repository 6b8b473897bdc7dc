"""The campaign job from hand-written JSON array files (records made up for the test)."""

import datetime as dt
import json
import os

from strata.operators import sinks
from strata.plans import campaigns as plan
from strata.sources.schemas import AD_EVENT_SCHEMA, STORE_SCHEMA, USER_PROFILE_SCHEMA

LOAD = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

EVENTS = [
    {"campaign_id": "C1", "event_time": "2024-01-01T23:30:00.000-02:00", "os_type": "ios",
     "place_id": "P1", "user_id": " 7 ", "event_type": "click", "bid_price": 0.5,
     "received_at": "2024-01-02T01:31:00.000000Z", "extra": "kept"},
    {"campaign_id": "C1", "event_time": "2024-01-02T01:30:00Z", "os_type": "ios",
     "place_id": "P1", "user_id": "7", "event_type": "click", "bid_price": 0.5,
     "received_at": "2024-01-02T01:31:00.000000Z"},
    {"campaign_id": "C1", "event_time": "2024/01/02 01:30:00", "os_type": None,
     "place_id": "P9", "user_id": "n/a", "event_type": "impression",
     "received_at": "2024-01-02T01:31:00.000000Z"},
]
PROFILES = [
    {"user_id": "7", "age_group": "18-24", "category": ["Sports", "sports"], "country": "FR",
     "gender": "female"},
    {"user_id": "8", "age_group": "25-34", "category": [], "country": "DE", "gender": "male"},
    {"user_id": "9", "age_group": None, "category": None, "country": None, "gender": None},
]
STORES = [{"store_name": "North", "place_ids": ["P1", "P2"]},
          {"store_name": "South", "place_ids": ["P1"]},
          {"store_name": "Closed", "place_ids": None}]


def _write(folder, name, records, pretty=False):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        json.dump(records, fh, indent=2 if pretty else None)


def _run(spark, scratch, schemas=None):
    _write(f"{scratch}/events", "a.json", EVENTS[:2], pretty=True)
    _write(f"{scratch}/events", "b.json", EVENTS[2:])
    _write(f"{scratch}/profiles", "p.json", PROFILES)
    _write(f"{scratch}/stores", "s.json", STORES)
    return plan.run_campaign_job(spark, f"{scratch}/events", f"{scratch}/profiles",
                                 f"{scratch}/stores", f"{scratch}/lake", LOAD, schemas=schemas)


def test_campaign_job_from_json_arrays(spark, scratch):
    paths = _run(spark, scratch)
    bronze = sinks.read_table(spark, paths["ad_campaign_bz"])
    assert bronze.count() == 3 and "extra" in bronze.columns
    assert sorted(r.input_file for r in bronze.collect()) == ["a.json", "a.json", "b.json"]
    silver = sinks.read_table(spark, paths["ad_campaign_sv"])
    times = sorted(((r.user_id, r.event_time) for r in silver.collect()),
                   key=lambda r: (r[0] is not None, r[0] or 0))
    # Both valid event times are the same instant; the slash form gives NULL.
    assert times[0] == (None, None)
    assert times[1] == times[2] == (7, dt.datetime(2024, 1, 2, 1, 30))
    assert sinks.read_table(spark, paths["user_profile_sv"]).count() == 2
    by_store = {r.store_name: r.count_events
                for r in sinks.read_table(spark, paths["events_by_store"]).collect()}
    assert by_store == {"North": 2, "South": 2, None: 1}
    by_gender = {r.gender: r.count_events
                 for r in sinks.read_table(spark, paths["events_by_gender"]).collect()}
    # The kept unknown field makes the two typed events differ, so both count; the
    # unparsable user has no gender.
    assert by_gender == {"female": 2, None: 1}


def test_campaign_job_with_given_schemas(spark, scratch):
    schemas = {"ad_campaign": AD_EVENT_SCHEMA, "user_profile": USER_PROFILE_SCHEMA,
               "store": STORE_SCHEMA}
    paths = _run(spark, scratch, schemas)
    bronze = sinks.read_table(spark, paths["ad_campaign_bz"])
    assert "extra" not in bronze.columns and bronze.count() == 3
    assert sinks.read_table(spark, paths["events_by_os"]).count() == 2
    # Without the unknown field the two events are identical once typed: counted once.
    by_gender = {r.gender: r.count_events
                 for r in sinks.read_table(spark, paths["events_by_gender"]).collect()}
    assert by_gender == {"female": 1, None: 1}
