"""Hand-computed answers on the eight-passage fixture."""

from __future__ import annotations

import pytest

from roadflow.operators import journeys, quality
from tests import fixtures


def test_common_cars_areas(spark):
    got = journeys.common_cars_areas(fixtures.flow(spark), "01", "02").collect()
    assert sorted(r.car for r in got) == ["A", "B"]


def test_car_tracks(spark):
    got = {r.car: r.car_track for r in journeys.car_tracks(fixtures.flow(spark)).collect()}
    assert got == {"A": "0001-->0002-->0002-->0004", "B": "0001-->0002-->0004", "C_1": "0009"}


def test_monitor_transitions(spark):
    got = {(r.from_monitor, r.to_monitor): (r.transitions, round(r.rate, 6))
           for r in journeys.monitor_transitions(fixtures.flow(spark)).collect()}
    assert got == {("0001", "0002"): (2, 1.0), ("0002", "0004"): (2, round(2 / 3, 6)),
                   ("0002", "0002"): (1, round(1 / 3, 6))}


def test_transition_travel_times(spark):
    got = sorted(tuple(r) for r in journeys.transition_travel_times(fixtures.flow(spark)).collect())
    assert got == [("0001", "0002", 2, 1890.0, 240, 3540), ("0002", "0002", 1, 0.0, 0, 0),
                   ("0002", "0004", 2, 42540.0, 480, 84600)]


def test_car_revisits(spark):
    got = [tuple(r) for r in journeys.car_revisits(fixtures.flow(spark)).collect()]
    assert got == [("A", "0002", 2, 0, 0.0, 0)]


def test_common_cars_monitors(spark):
    flow = fixtures.flow(spark)
    assert sorted(r.car for r in journeys.common_cars_monitors(flow, "0001", "0002").collect()) == ["A", "B"]
    assert journeys.common_cars_monitors(flow, "0001", "0009").collect() == []


def test_common_cars_all_area_pairs(spark):
    got = [tuple(r) for r in journeys.common_cars_all_area_pairs(fixtures.flow(spark)).collect()]
    assert got == [("01", "02", 2)]


def test_duplicate_passages(spark):
    rows = fixtures.GOLDEN_PASSAGES + fixtures.GOLDEN_PASSAGES[:1] * 2
    got = [tuple(r) for r in quality.duplicate_passages(fixtures.raw_flow(spark, rows)).collect()]
    assert got == [("0001", "10001", 3, 2)]
