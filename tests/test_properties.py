"""Properties of the ranking on seeded random graphs, and the shape of the step plans."""

from __future__ import annotations

import random

import pytest

from surfrank.operators.rank import GroupRun, iterate_ranks
from surfrank.plans.ranking_job import rank_dump
from surfrank.session import Workspace
from surfrank.sources.ranking_text import format_ranking_lines
from tests.model import DumpModel
from tests.test_ranking import dump_of, page


def random_pages(seed: int, n: int = 25):
    rnd = random.Random(seed)
    titles = [f"P{i}" for i in range(n)]
    lines = []
    for t in titles:
        k = rnd.choice([0, 0, 1, 2, 3, 5, 8])
        targets = [rnd.choice(titles) for _ in range(k)] + (["Missing page"] if rnd.random() < 0.3 else [])
        lines.append(page(t, *targets))
    return lines


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_model_and_invariants(spark, seed):
    lines = random_pages(seed)
    rows = [{"shard": "f", "byte_offset": i, "line": x} for i, x in enumerate(lines)]
    want, trace = DumpModel(rows).rank()
    shuffled = lines[:]
    random.Random(seed + 100).shuffle(shuffled)
    result = rank_dump(spark, dump_of(spark, shuffled), buckets=3)
    got = {r["title"]: r["rank"] for r in result.ranks.collect()}
    assert set(got) == set(want)
    for t in want:
        assert got[t] == pytest.approx(want[t], rel=1e-9)
    n = len(lines)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert min(got.values()) >= (1 - 0.85) / n - 1e-15
    deltas = [t["l1_delta"] for t in result.outcome.trace]
    for a, b in zip(deltas, deltas[1:]):
        assert b <= 0.85 * a + 1e-12


def test_tab_in_title_ranks_but_cannot_be_written(spark):
    plain = {r["title"]: r["rank"] for r in rank_dump(spark, dump_of(spark, [page("X", "B"), page("B")])).ranks.collect()}
    result = rank_dump(spark, dump_of(spark, [page("x\ty", "B"), page("B")]))
    got = {r["title"]: r["rank"] for r in result.ranks.collect()}
    assert got["x\ty"] == pytest.approx(plain["X"], abs=1e-15)
    with pytest.raises(Exception):
        format_ranking_lines(result.ranking()).collect()


def test_a_step_shuffles_only_its_contributions(spark, capsys):
    plans = []

    class Recording(Workspace):
        def materialize_bucketed(self, df, name, *args, **options):
            if name.startswith("ranks_0"):
                df.explain()
                plans.append(capsys.readouterr().out)
            return super().materialize_bucketed(df, name, *args, **options)

    graph = rank_dump(spark, dump_of(spark, random_pages(7)), max_iter=1).graph
    iterate_ranks(Recording(spark, "plan_shape"), graph.edges, graph.start, {0: GroupRun(graph.n_pages, 0, 3)}, tol=0.0)
    assert len(plans) == 3
    for text in plans:
        assert text.count("Exchange hashpartitioning") == 1
        assert text.count("SortMergeJoin") == 2 and "Python" not in text


def test_random_walks_approximate_the_ranking(spark):
    from surfrank.operators.rankgraph import build_rank_graph
    from surfrank.operators.extract import titled_pages
    from surfrank.operators.walks import random_walk_ranks

    lines = random_pages(11)
    rows = [{"shard": "f", "byte_offset": i, "line": x} for i, x in enumerate(lines)]
    exact, _ = DumpModel(rows).rank(tol=1e-12, max_iter=200)
    ws = Workspace(spark, "walk_test")
    graph = build_rank_graph(ws, titled_pages(dump_of(spark, lines)))
    ranks, steps = random_walk_ranks(ws, graph, walkers=64)
    names = {r["v"]: r["title"] for r in graph.vertices.collect()}
    est = {names[r["v"]]: r["rank"] for r in ranks.collect()}
    assert sum(est.values()) == pytest.approx(1.0, abs=1e-9)
    assert sum(abs(est[t] - exact[t]) for t in exact) < 0.15
    assert steps > 5
