"""Loads, appends and backfills that run again, break off, or meet files in an unusual order (made-up trips)."""

import datetime as dt
import os
import tempfile

import pytest

from cabmart.operators import reports, trips
from tests.golden import calendar, golden_landed, weather


def new_folder():
    return tempfile.mkdtemp(prefix="again-")


def test_tipping_and_pickup_reports(spark):
    fact = trips.fact_trips(trips.enrich_trips(trips.clean_trips(trips.raw_from_landed(golden_landed(spark)))))
    bands = {tuple(r) for r in reports.tipping_by_distance_duration(fact).collect()}
    assert bands == {(2, 10, 1, 1, 100.0, 20.0), (4, 0, 1, 0, 0.0, 0.0), (8, 20, 1, 0, 0.0, 0.0), (1, 0, 1, 0, 0.0, 0.0)}
    by_hour = {(int(r[0]), *r[1:]) for r in reports.tipping_by_area_hour(fact).collect()}
    assert by_hour == {(8, 8, 1, 1, 100.0, 20.0), (-1, 8, 1, 0, 0.0, 0.0), (76, 23, 1, 0, 0.0, 0.0), (8, 9, 2, 0, 0.0, 0.0)}
    shares = {(int(r[0]), *r[1:]) for r in reports.pickups_by_area_weekday_hour(fact).collect()}
    assert shares == {(8, "Monday", 8, 1, 50.0), (-1, "Monday", 8, 1, 50.0), (76, "Monday", 23, 1, 100.0),
                      (8, "Tuesday", 9, 2, 100.0), (32, "Wednesday", 0, 1, 100.0)}
