"""Routes, companions and daily figures, checked by hand or by a plain search."""

from __future__ import annotations

import collections
import datetime as dt
import heapq
import itertools
import os
import random
import tempfile

import pytest
from roadflow.plans import jobs


def plain_search(links, start):
    """Dijkstra's search."""
    done, queue = {}, [(0, start)]
    while queue:
        seconds, here = heapq.heappop(queue)
        if here not in done:
            done[here] = seconds
            for (a, b), n in links.items():
                if a == here and b not in done:
                    heapq.heappush(queue, (seconds + n, b))
    return done


def test_a_second_update_changes_no_figure_and_no_file(spark, sf0001):
    output = tempfile.mkdtemp(prefix="roadflow-daily-")
    changes = jobs.daily_volume_update_job(spark, sf0001, output).collect()
    assert changes and all(r.new_passages > r.old_passages and r.new_cars >= r.old_cars for r in changes)
    files = {day: os.listdir(f"{output}/daily_volume/{day}") for day in os.listdir(f"{output}/daily_volume") if "=" in day}
    assert jobs.update_daily_volume(spark, sf0001, output).count() == 0
    assert files == {day: os.listdir(f"{output}/daily_volume/{day}") for day in files}
