"""Sketch jobs against exact answers, within the error they promise."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from surfrank.operators import sketches
from surfrank.plans import approx_jobs as aj
from tests.model import DumpModel, load_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, DumpModel(load_rows(os.path.join(d, "dump_lines.parquet")))


def test_distinct_titles(spark, case):
    d, m = case
    (r,) = aj.approx_distinct_titles(spark, d).collect()
    assert abs(r["approx_vertices"] - len(m.vertices)) <= 0.05 * len(m.vertices)


def test_in_degree_sketch_bounds(spark, case):
    d, m = case
    total = sum(m.edges.values())
    got = {r["title"]: r["approx_in_degree"] for r in aj.approx_in_degree_sketch(spark, d).collect()}
    assert set(got) == set(m.vertices)
    for v in m.vertices:
        assert m.in_degree[v] <= got[v] <= m.in_degree[v] + 0.001 * total


def test_top_link_targets_bounds(spark, case):
    d, m = case
    counts = Counter(t for ts in m.links.values() for t in ts)
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    got = {r["target"]: r["approx_occurrences"] for r in aj.approx_top_link_targets(spark, d).collect()}
    assert len(got) <= 25
    for t, c in counts.items():
        if c > c20 + 0.001 * total:
            assert t in got
    for t, est in got.items():
        assert counts[t] >= c20 - 0.001 * total
        assert abs(est - counts[t]) <= 0.001 * total


def test_heavy_hitters_error_bound(spark):
    # made-up skewed items: one item takes a third of the rows
    items = ["hot"] * 3000 + [f"k{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    got = {r["item"]: r["count"] for r in sketches.heavy_hitters(df, "item", k=50).collect()}
    exact = Counter(items)
    assert got["hot"] >= exact["hot"] - len(items) / 51
    for k, v in got.items():
        assert exact[k] - len(items) / 51 <= v <= exact[k]


def test_rank_quantiles(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    want, _ = DumpModel(load_rows(os.path.join(d, "dump_lines.parquet"))).rank()
    values = sorted(want.values())
    v = len(values)
    for r in aj.approx_rank_quantiles(spark, d).collect():
        lo = sum(1 for x in values if x < r["rank"] * (1 - 1e-12))
        hi = sum(1 for x in values if x <= r["rank"] * (1 + 1e-12))
        assert lo - 0.01 * v <= r["p"] * v <= hi + 0.01 * v


def test_daily_edited_titles(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = load_rows(os.path.join(d, "page_updates.parquet"))
    per_day = {}
    for r in rows:
        if r["event_ts"] is not None:
            day = r["event_ts"].replace(hour=0, minute=0, second=0, microsecond=0, tzinfo=None)
            per_day.setdefault(day, set()).add(r["page_title"])
    got = {r["day_start"]: r["approx_titles"] for r in aj.approx_daily_edited_titles(spark, d).collect()}
    assert set(got) == set(per_day)
    for day, titles in per_day.items():
        assert abs(got[day] - len(titles)) <= 0.05 * len(titles)
