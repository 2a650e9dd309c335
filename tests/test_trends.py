"""Monthly route trends and hourly stop delays."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

from punctum.plans import inputs
from punctum.plans.stops import STOP_DELAYS_BY_HOUR_SQL, stop_delays_by_hour
from punctum.plans.trends import route_delay_trend
from tests.compare import assert_same_rows


def test_route_trend_follows_consecutive_months(spark, sf0001):
    rows = route_delay_trend(spark, sf0001).toPandas()
    trips = inputs.clean_trips(spark, sf0001).toPandas()
    assert rows["trips"].sum() == len(trips)
    for _, route in rows.groupby("route", dropna=False):
        rates, rising = {}, {}
        for r in route.sort_values("month").itertuples():
            month = pd.Period(r.month, "M")
            previous = rates.get(month - 1)
            assert previous is None and pd.isna(r.previous_rate) or r.previous_rate == previous
            up = previous is not None and r.rate_15 > previous
            rates[month], rising[month] = r.rate_15, rising.get(month - 1, 0) + 1 if up else 0
            assert r.rising_months == rising[month]


def test_stop_delays_by_hour_match_their_statement(spark, sf0001):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW stop_events AS SELECT * FROM '{os.path.join(sf0001, 'stop_events.parquet')}'")
    assert_same_rows(stop_delays_by_hour(spark, sf0001), con.sql(STOP_DELAYS_BY_HOUR_SQL).df(), rel=1e-7)
