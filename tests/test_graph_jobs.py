"""Click distances, ranks by edits and the kept graph, against plain Python. All pages are made up."""

import datetime as dt
from collections import defaultdict, deque

import pytest

from surfrank.operators.distance import click_distances
from surfrank.operators.updates import weekly_changes
from surfrank.plans import dump_ranking, feed_jobs
from surfrank.session import Workspace
from tests.model import DumpModel, load_rows, positions, utf16


def clicks_from(start, edges) -> dict:
    following = defaultdict(set)
    for src, dst in edges:
        following[src].add(dst)
    found, waiting = {start: 0}, deque([start])
    while waiting:
        page = waiting.popleft()
        for target in following[page] - set(found):
            found[target] = found[page] + 1
            waiting.append(target)
    return found


def test_clicks_on_a_long_chain_with_loops_and_unreached_pages(spark):
    chain = [(i, i + 1) for i in range(40)] + [(i, i) for i in range(5)] + [(7, 3), (40, 0), (2, 30), (2, 30), (99, 0), (98, 99)]
    edges = spark.createDataFrame(chain, "src long, dst long")
    found = click_distances(Workspace(spark, "chain"), edges, spark.createDataFrame([(0,)], "v long"))
    assert {r["v"]: r["clicks"] for r in found.collect()} == clicks_from(0, chain)
    alone = click_distances(Workspace(spark, "alone"), edges.limit(0), spark.createDataFrame([(5,)], "v long"))
    assert [tuple(r) for r in alone.collect()] == [(5, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_click_distance_from_top_page(spark, data_root, folder):
    model = DumpModel(load_rows(f"{data_root}/{folder}/dump_lines.parquet"))
    top = min(model.vertices, key=lambda t: (-model.in_degree[t], utf16(t)))
    want = clicks_from(top, model.edges)
    rows = dump_ranking.click_distance_from_top_page(spark, f"{data_root}/{folder}").collect()
    assert {r["title"]: r["clicks"] for r in rows} == {t: want.get(t) for t in model.vertices}
    assert len(rows) == len(model.vertices)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rank_by_edit_activity(spark, data_root, folder):
    model = DumpModel(load_rows(f"{data_root}/{folder}/dump_lines.parquet"))
    revisions = defaultdict(set)
    for row in load_rows(f"{data_root}/{folder}/page_updates.parquet"):
        if row["page_title"] in model.vertices:
            revisions[row["page_title"]].add(row["rev_id"])
    total = sum(map(len, revisions.values()))
    weight = {v: len(revisions[v]) / total for v in model.vertices}
    rank = dict(weight)
    for _ in range(30):
        dangling = sum(r for v, r in rank.items() if not model.out_degree[v])
        inbound = defaultdict(float)
        for (src, dst), n in model.edges.items():
            inbound[dst] += rank[src] / model.out_degree[src] * n
        new = {v: (1 - 0.85) * w + 0.85 * (inbound[v] + dangling * w) for v, w in weight.items()}
        moved, rank = sum(abs(new[v] - rank[v]) for v in new), new
        if moved < 0.001:
            break
    rows = feed_jobs.rank_by_edit_activity(spark, f"{data_root}/{folder}").collect()
    assert {r["title"]: r["rank"] for r in rows} == pytest.approx(rank, abs=1e-12)
    assert {r["title"]: r["revisions"] for r in rows} == {v: len(revisions[v]) for v in model.vertices}
    assert sum(r["rank"] for r in rows) == pytest.approx(1, abs=1e-9)
    assert all((r["rank"] == 0) == (rank[r["title"]] == 0) for r in rows)
    assert {r["title"]: r["position"] for r in rows} == positions({r["title"]: r["rank"] for r in rows})


def test_weekly_changes_name_each_new_winner_once(spark):
    day = lambda d, h=0: dt.datetime(2026, 3, d, h)
    page = "<page><title>%s</title>[[b]] [[C|x]]</page>"
    rows = [
        (1, "A", "edit", day(2), day(2), page % "A"),
        (1, "A", "edit", day(2), day(2), page % "A"),  # landed twice
        (3, "A", "edit", day(8, 23), day(8, 23), page % "A "),  # a Sunday, the same week
        (2, "A", "edit", day(3), day(9), page % "late"),  # older than the winner: no change
        (4, "A", "edit", None, day(9), page % "undated"),
        (5, "B", "create", day(10), day(10), "no title"),
        (6, "A", "delete", day(16), day(16), None),
    ]
    feed = spark.createDataFrame(rows, "rev_id long, page_title string, action string, event_ts timestamp, arrival_ts timestamp, line string")
    found = sorted(tuple(r) for r in weekly_changes(feed).drop("targets").collect())
    first = found[0][0]
    assert found == [(first, "A", "edit", "A "), (first + 1, "B", "create", None), (first + 2, "A", "delete", None)]


def test_rank_on_arrival_steps_equals_ranking_each_merged_dump_anew(spark, data_root):
    path = f"{data_root}/sf0.001"
    dump = {(r["shard"], r["byte_offset"]): r for r in load_rows(f"{path}/dump_lines.parquet")}
    titles = DumpModel(list(dump.values())).title
    feed = {r["rev_id"]: r for r in load_rows(f"{path}/page_updates.parquet")}
    monday = lambda r: (r["arrival_ts"] - dt.timedelta(days=r["arrival_ts"].weekday())).date()

    def steps(model, start):
        """Ranks from a given start, and the steps they took."""
        n, rank = model.n_pages, start
        for step in range(1, 31):
            dangling = sum(r for v, r in rank.items() if not model.out_degree[v])
            inbound = defaultdict(float)
            for (src, dst), k in model.edges.items():
                inbound[dst] += rank[src] / model.out_degree[src] * k
            new = {v: (1 - 0.85) / n + 0.85 * (inbound[v] + dangling / n) for v in rank}
            moved, rank = sum(abs(new[v] - rank[v]) for v in new), new
            if moved < 0.001:
                break
        return rank, step

    def merged(revisions):
        winners = {}
        for r in revisions:
            if r["event_ts"] is not None:
                best = winners.get(r["page_title"])
                if best is None or (r["event_ts"], r["rev_id"]) > (best["event_ts"], best["rev_id"]):
                    winners[r["page_title"]] = r
        rows = [row for place, row in dump.items() if titles.get(place) not in winners]
        rows += [{"shard": "feed", "byte_offset": r["rev_id"], "line": r["line"]} for r in winners.values() if r["action"] != "delete"]
        return DumpModel(rows)

    uniform = lambda model: dict.fromkeys(model.vertices, 1 / len(model.vertices))
    model = DumpModel(list(dump.values()))
    warm, _ = steps(model, uniform(model))
    want = []
    for week in sorted({monday(r) for r in feed.values()}):
        model = merged([r for r in feed.values() if monday(r) <= week])
        cold, cold_steps = steps(model, uniform(model))
        start = {v: warm.get(v, 1 / len(model.vertices)) for v in model.vertices}
        total = sum(start.values())
        warm, warm_steps = steps(model, {v: r / total for v, r in start.items()})
        want.append((week, warm_steps, cold_steps, sum(abs(warm[v] - cold[v]) for v in cold)))
    found = sorted(tuple(r) for r in feed_jobs.rank_on_arrival_steps(spark, path).collect())
    assert [(w.date(), a, b) for w, a, b, _ in found] == [row[:3] for row in want]
    assert [d for *_, d in found] == pytest.approx([d for *_, d in want], abs=1e-12)
