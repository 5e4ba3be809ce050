"""Graph analyses checked against a brute-force computation on the driver
over the small transition table of the sf0.01 tables."""

from __future__ import annotations

import numpy as np

from roadflow.operators import journeys, network
from roadflow.sources.flow import scan_flow
from tests import fixtures


def _transitions(spark, sf001):
    return journeys.monitor_transitions(scan_flow(spark, sf001)).checkpoint()


def _pagerank(rows, damping=0.85):
    nodes = sorted({r[0] for r in rows} | {r[1] for r in rows})
    index = {n: i for i, n in enumerate(nodes)}
    m = len(nodes)
    p = np.zeros((m, m))
    for a, b, rate in rows:
        p[index[a], index[b]] = rate
    dangling = p.sum(axis=1) < 0.5
    g = damping * p + np.outer(dangling, np.full(m, damping / m)) + (1 - damping) / m
    vals, vecs = np.linalg.eig(g.T)
    v = np.real(vecs[:, np.argmin(np.abs(vals - 1))])
    return dict(zip(nodes, v / v.sum()))


def test_transition_rank_matches_eigenvector(spark, sf001):
    tr = _transitions(spark, sf001)
    expected = _pagerank([(r.from_monitor, r.to_monitor, r.rate) for r in tr.collect()])
    got = {r.monitor_id: r.score for r in network.transition_rank(tr).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-4 * v, (k, got[k], v)


def test_transition_rank_with_dangling_monitor(spark):
    # 0009 is only reached from nowhere and 0004 has no way out in this fixture
    tr = journeys.monitor_transitions(fixtures.flow(spark))
    expected = _pagerank([(r.from_monitor, r.to_monitor, r.rate) for r in tr.collect()])
    got = {r.monitor_id: r.score for r in network.transition_rank(tr).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-4 * v
    assert abs(sum(got.values()) - 1) < 1e-9


def _components(rows):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in rows:
        find(a), find(b)
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_groups_match_union_find(spark, sf001):
    tr = _transitions(spark, sf001)
    expected = _components([(r.from_monitor, r.to_monitor) for r in tr.collect()])
    got = {r.monitor_id: r.group_id for r in network.connected_groups(tr).collect()}
    assert got == expected


def test_connected_groups_split_network(spark):
    rows = [("0001", "0002", 1, 1.0), ("0002", "0003", 1, 1.0), ("0007", "0007", 1, 1.0),
            ("0009", "0008", 1, 1.0)]
    tr = spark.createDataFrame(rows, "from_monitor string, to_monitor string, transitions bigint, rate double")
    got = {r.monitor_id: r.group_id for r in network.connected_groups(tr).collect()}
    assert got == {"0001": "0001", "0002": "0001", "0003": "0001", "0007": "0007",
                   "0008": "0008", "0009": "0008"}
