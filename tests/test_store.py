"""Stored tables under changes that come late, in any order, or are broken off. All rows are made up."""

import datetime as dt
import random

import pytest

from cumulus.config import DEFAULT
from cumulus.plans.panel import daily_with_cumulative
from cumulus.plans.stored import DAILY, EDGES, PANEL, update_panel
from cumulus.session import fresh_dir, shared_dir
from cumulus.sources.store import MonthStore
from tests.conftest import rows_of


def made_up_panel(seed):
    """Three series over a year, with gaps of several months."""
    rng = random.Random(seed)
    days = [dt.date(2020, 1, 1) + dt.timedelta(d) for d in range(366)]
    rows = []
    for state in ("Ohio", "Utah", "Iowa"):
        kept = [d for d in days if d.month not in rng.sample(range(1, 13), 4) and rng.random() < 0.2]
        rows += [("US", state, d, rng.randrange(1000), rng.randrange(100), 0) for d in kept]
    rng.shuffle(rows)
    return rows


def test_increments_follow_late_changes_without_reading_other_months(spark):
    shared_dir(spark)
    root, rows = fresh_dir(spark, "store"), made_up_panel(1)
    for part in (rows[::2], rows[1::4], rows[3::4], [(*rows[0][:3], 7777, 1, 1)]):
        store = MonthStore(spark, root)
        update_panel(store, spark.createDataFrame(part, PANEL.schema), DEFAULT)
        store.commit()
        whole = MonthStore(spark, root)
        assert rows_of(whole.read(DAILY)) == rows_of(daily_with_cumulative(whole.read(PANEL), DEFAULT))
    month = rows[0][2].replace(day=1)
    files = whole.read(PANEL, [month]).inputFiles()
    assert files and all(f"stored_month={month}" in f for f in files)
    assert whole.read(EDGES).count() <= 2 * 3 * 12


@pytest.mark.parametrize("stopped_at", range(1, 4))
def test_a_change_that_stops_half_way_leaves_the_tables_as_they_were(spark, monkeypatch, stopped_at):
    shared_dir(spark)
    root, rows = fresh_dir(spark, "store"), made_up_panel(2)
    first, second = (spark.createDataFrame(part, PANEL.schema) for part in (rows[::2], rows[1::2]))
    store = MonthStore(spark, root)
    update_panel(store, first, DEFAULT)
    store.commit()
    before = rows_of(MonthStore(spark, root).read(DAILY))

    write, writes = MonthStore._write, []

    def stopping(self, *args):
        writes.append(1)
        write(self, *args)
        if len(writes) == stopped_at:
            raise RuntimeError("stopped")

    monkeypatch.setattr(MonthStore, "_write", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        update_panel(MonthStore(spark, root), second, DEFAULT)
    assert rows_of(MonthStore(spark, root).read(DAILY)) == before
    again = MonthStore(spark, root)
    update_panel(again, second, DEFAULT)
    again.commit()
    now = MonthStore(spark, root)
    assert rows_of(now.read(DAILY)) == rows_of(daily_with_cumulative(spark.createDataFrame(rows, PANEL.schema), DEFAULT))
    assert rows_of(MonthStore(spark, root, version=1).read(DAILY)) == before


def test_an_empty_store_has_no_rows(spark):
    store = MonthStore(spark, fresh_dir(spark, "store"))
    assert store.read(PANEL).count() == 0 and store.upsert(PANEL, spark.createDataFrame([], PANEL.schema)) == set()
    assert store.commit() == 1 and MonthStore(spark, store.root).read(PANEL).count() == 0
