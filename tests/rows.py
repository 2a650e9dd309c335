"""Builders of small, made-up input rows for the tests."""

from __future__ import annotations

import datetime as dt

from punctum.schemas import STOP_EVENTS

_BASE = dict(
    trip_id="T0000001", service_date=dt.date(2024, 5, 14), train_number="6101",
    origin_code="100001", origin_point_type="ST", origin_name="Aurel Central",
    dest_code="200002", dest_point_type="ST", dest_name="Brisac",
    operator_code="OPRA", operator_name="Rail One", service_code="S1", service_label="HST - North",
    stop_rank=1, point_code="100001", point_type="ST", point_name="Aurel Central",
    line_code="L1", kilometre_point="0+000", distance_m=0.0, event_type="D",
    scheduled_at=dt.datetime(2024, 5, 14, 8, 0), observed_at=dt.datetime(2024, 5, 14, 8, 1),
    estimated_at=dt.datetime(2024, 5, 14, 8, 1), engine_id="E1", composition="US",
    traction="E", service_family="open", file_year=2024, line_no=1,
)


def stop(**overrides) -> tuple:
    """One stop row with made-up defaults; keyword arguments replace fields."""
    row = dict(_BASE, **overrides)
    return tuple(row[f.name] for f in STOP_EVENTS.fields)


def trip_rows(trip_id="T0000001", dep_sched=dt.datetime(2024, 5, 14, 8, 0), dep_delay_s=60,
              arr_sched=dt.datetime(2024, 5, 14, 9, 0), arr_delay_s=0, line=1, distance=1000.0,
              **common) -> list[tuple]:
    """A departure row, an intermediate passing row and an arrival row of one trip."""
    dep_obs = dep_sched + dt.timedelta(seconds=dep_delay_s)
    arr_obs = arr_sched + dt.timedelta(seconds=arr_delay_s)
    mid = dep_sched + (arr_sched - dep_sched) / 2
    return [
        stop(trip_id=trip_id, line_no=line, stop_rank=1, event_type="D", point_code="100001",
             scheduled_at=dep_sched, observed_at=dep_obs, estimated_at=dep_obs, distance_m=0.0,
             **common),
        stop(trip_id=trip_id, line_no=line + 1, stop_rank=2, event_type="P", point_code="150000",
             scheduled_at=mid, observed_at=mid, estimated_at=mid, distance_m=distance / 2, **common),
        stop(trip_id=trip_id, line_no=line + 2, stop_rank=3, event_type="A", point_code="200002",
             scheduled_at=arr_sched, observed_at=arr_obs, estimated_at=arr_obs, distance_m=distance,
             **common),
    ]
