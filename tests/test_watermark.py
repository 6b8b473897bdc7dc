"""The ledger under updates of several applications at once."""

import contextlib
import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from strata.operators import commits
from strata.sources import watermark

TIMES = [dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 5)]
SOURCES = ["customers", "drivers", "loans"]


@pytest.fixture()
def ledger(spark, scratch):
    path = os.path.join(scratch, "ledger")
    watermark.register(spark, path, SOURCES)
    return path


def test_no_update_of_another_application_is_lost(spark, ledger, monkeypatch):
    monkeypatch.setattr(watermark, "_LEDGER_LOCK", contextlib.nullcontext())  # threads as applications

    def load(source):
        for time in TIMES:
            watermark.advance(spark, ledger, source, time)

    with ThreadPoolExecutor() as pool:
        list(pool.map(load, SOURCES))
    assert {source: watermark.lookup(spark, ledger, source) for source in SOURCES} == dict.fromkeys(
        SOURCES, TIMES[-1])
    assert commits.newest(spark, ledger).number == 1 + len(SOURCES) * len(TIMES)


def test_stopped_application_does_not_block_the_ledger(spark, ledger, monkeypatch):
    monkeypatch.setattr(watermark, "CLAIM_SECONDS", 0.2)
    assert commits.claim(spark, ledger)  # and then nothing is written
    for time in TIMES[:2]:
        watermark.advance(spark, ledger, "loans", time)
    assert watermark.lookup(spark, ledger, "loans") == TIMES[1]
    assert watermark.lookup(spark, ledger, "drivers") == watermark.EPOCH
