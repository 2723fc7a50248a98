"""The ranking loop: exact small graphs, the dump against the brute-force model, layouts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from surfrank.operators.order import assign_positions, rank_order
from surfrank.operators.rank import GroupRun, iterate_ranks
from surfrank.plans import dump_ranking as q
from surfrank.plans.ranking_job import rank_dump
from surfrank.session import Workspace
from tests.model import DumpModel, load_rows, positions

SIX_PAGE_DUMP = [
    "<page><title>A</title><text>[[B]] [[b|alias]] [[C#History]] [[Nowhere]]</text></page>",
    "<page><title>B</title><text>[[C]]</text></page>",
    "<page><title>C</title><text>[[A]] [[C]] [[r&amp;D]]</text></page>",
    "<page><title>D</title><text>[[Nowhere]] [[#Local]]</text></page>",
    "<page><title>E</title><text>No links.</text></page>",
    "<page><title>R&amp;D</title><text>No links.</text></page>",
]


def dump_of(spark, lines):
    rows = [("f", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "shard string, byte_offset bigint, line string")


def page(title, *targets):
    return f"<page><title>{title}</title><text>{' '.join(f'[[{t}]]' for t in targets)}</text></page>"


def ranks_of(result):
    return {r["title"]: r["rank"] for r in result.ranks.collect()}


def test_six_page_dump(spark):
    result = rank_dump(spark, dump_of(spark, SIX_PAGE_DUMP))
    counts = result.counts()
    assert (counts["n_pages"], counts["n_vertices"], counts["n_dangling"]) == (6, 6, 3)
    ranking = {r["title"]: (r["rank"], r["position"]) for r in result.ranking().collect()}
    expected = [("C", 0.358382461630), ("A", 0.169932517062), ("R&D", 0.169932517062),
                ("B", 0.164777393100), ("D", 0.068487555573), ("E", 0.068487555573)]
    for pos, (title, rank) in enumerate(expected, start=1):
        assert ranking[title][0] == pytest.approx(rank, abs=1e-12)
        assert ranking[title][1] == pos
    deltas = [t["l1_delta"] for t in result.outcome.trace]
    assert [round(x, 9) for x in deltas] == [0.377777778, 0.16724537, 0.048333912, 0.019602087,
                                            0.009605246, 0.004039117, 0.001771975, 0.00071994]
    assert result.outcome.trace[0]["dangling_mass"] == pytest.approx(0.5, abs=1e-15)


def test_first_step_matches_exact_fractions(spark):
    result = rank_dump(spark, dump_of(spark, SIX_PAGE_DUMP), max_iter=1)
    got = ranks_of(result)
    want = {"C": 239 / 720, "A": 103 / 720, "R&D": 103 / 720, "B": 137 / 720, "D": 23 / 240, "E": 23 / 240}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-15)


@pytest.mark.parametrize(
    "lines, steps, want",
    [
        ([page("A")], 1, {"A": 1.0}),
        ([page("A"), page("B")], 1, {"A": 0.5, "B": 0.5}),
        ([page("A", "B"), page("B", "C"), page("C", "A")], 1, {"A": 1 / 3, "B": 1 / 3, "C": 1 / 3}),
        ([page("A", "B"), page("B", "A"), page("C", "A")], 30,
         {"A": 0.485317811594, "B": 0.464682188406, "C": 0.05}),
        ([page("A", "B"), page("A", "B"), page("B", "A")], 26, {"A": 0.335769689729, "B": 0.335769689729}),
    ],
)
def test_graph_shapes(spark, lines, steps, want):
    result = rank_dump(spark, dump_of(spark, lines))
    assert result.steps == steps
    got = ranks_of(result)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-12)
    if steps == 30:
        assert result.outcome.converged[0] is False
        assert round(result.outcome.trace[-1]["l1_delta"], 9) == 0.005087173


def test_no_steps_and_empty(spark):
    result = rank_dump(spark, dump_of(spark, SIX_PAGE_DUMP), max_iter=0)
    assert result.steps == 0
    ranking = result.ranking().orderBy("position").collect()
    assert [r["title"] for r in ranking] == ["A", "B", "C", "D", "E", "R&D"]
    assert all(r["rank"] == pytest.approx(1 / 6) for r in ranking)
    empty = rank_dump(spark, dump_of(spark, ["", "<mediawiki>"]))
    assert empty.ranking().count() == 0


def test_odd_titles_rank_like_plain_ones(spark):
    base = {r["title"]: r["rank"] for r in rank_dump(spark, dump_of(spark, [page("X", "B"), page("B")])).ranks.collect()}
    for odd in ["x###y", "x|y", " x", "Pure Dangling"]:
        got = ranks_of(rank_dump(spark, dump_of(spark, [page(odd, "B"), page("B")])))
        assert got[odd] == pytest.approx(base["X"], abs=1e-15)
        assert got["B"] == pytest.approx(base["B"], abs=1e-15)


def test_hot_sources_give_the_same_ranks(spark):
    lines = [page("A", *(["B"] * 5), "C", "D"), page("B", "A"), page("C", "A", "B"), page("D")]
    plain = ranks_of(rank_dump(spark, dump_of(spark, lines)))
    split = ranks_of(rank_dump(spark, dump_of(spark, lines), hot_degree=2))
    for k in plain:
        assert split[k] == pytest.approx(plain[k], abs=1e-15)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_dump_ranking_matches_model(spark, data_root, name):
    d = os.path.join(data_root, name)
    model = DumpModel(load_rows(os.path.join(d, "dump_lines.parquet")))
    want, trace = model.rank()
    got = {r["title"]: (r["rank"], r["position"]) for r in q.rank_wiki_dump(spark, d).collect()}
    assert set(got) == set(want)
    for t, r in want.items():
        assert got[t][0] == pytest.approx(r, rel=1e-9)
    pos = positions({t: got[t][0] for t in got})
    assert {t: got[t][1] for t in got} == pos
    got_trace = [(r["iteration"], r["l1_delta"], r["dangling_mass"], r["converged"])
                 for r in q.convergence_trace(spark, d).orderBy("iteration").collect()]
    assert len(got_trace) == len(trace)
    for a, b in zip(got_trace, trace):
        assert a[0] == b[0] and a[3] == b[3]
        assert a[1] == pytest.approx(b[1], rel=1e-9) and a[2] == pytest.approx(b[2], rel=1e-9)


def test_variants_match_model(spark, data_root):
    d = os.path.join(data_root, "odd")
    model = DumpModel(load_rows(os.path.join(d, "dump_lines.parquet")))
    cases = [
        (q.rank_fixed_steps, dict(tol=0.0, max_iter=5)),
        (q.rank_with_damping, dict(damping=0.5)),
        (q.rank_deduplicated_pages, dict(n_pages=len(model.vertices))),
    ]
    for fn, kw in cases:
        want, _ = model.rank(**kw)
        got = {r["title"]: r["rank"] for r in fn(spark, d).collect()}
        assert set(got) == set(want)
        for t in want:
            assert got[t] == pytest.approx(want[t], rel=1e-9)
    dedup = sum(r["rank"] for r in q.rank_deduplicated_pages(spark, d).collect())
    assert dedup == pytest.approx(1.0, abs=1e-9)


def test_first_step_and_deciles(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    model = DumpModel(load_rows(os.path.join(d, "dump_lines.parquet")))
    one, trace = model.rank(max_iter=1)
    rows = {r["title"]: r for r in q.first_step_ranks(spark, d).collect()}
    v = len(model.vertices)
    for t in model.vertices:
        assert rows[t]["rank"] == pytest.approx(one[t], rel=1e-12)
        assert rows[t]["change"] == pytest.approx(one[t] - 1 / v, rel=1e-9, abs=1e-15)
    assert sum(abs(r["change"]) for r in rows.values()) == pytest.approx(trace[0][1], rel=1e-9)
    final, _ = model.rank()
    values = sorted(final.values())
    dec = {r["decile"]: (r["rank"], r["vertices_at_or_below"]) for r in q.rank_deciles(spark, d).collect()}
    spark_values = sorted(r["rank"] for r in q.rank_wiki_dump(spark, d).collect())
    for k in range(1, 11):
        r = min(x for x in values if sum(1 for y in values if y <= x) * 10 >= k * v)
        assert dec[k][0] == pytest.approx(r, rel=1e-12)
        exact = min(x for x in spark_values if sum(1 for y in spark_values if y <= x) * 10 >= k * v)
        assert dec[k] == (exact, sum(1 for y in spark_values if y <= exact))


def test_positions_per_group(spark):
    ws = Workspace(spark, "test_positions")
    rows = [("g1", "b", 0.5), ("g1", "a", 0.5), ("g1", "c", 0.9), ("g2", "z", 0.1), ("g2", "😀", 0.2), ("g2", "Ａ", 0.2)]
    df = spark.createDataFrame(rows, "run string, title string, rank double")
    got = {(r["run"], r["title"]): r["position"]
           for r in assign_positions(ws, df, rank_order(), ["run"], partitions=3).collect()}
    assert got == {("g1", "c"): 1, ("g1", "a"): 2, ("g1", "b"): 3, ("g2", "😀"): 1, ("g2", "Ａ"): 2, ("g2", "z"): 3}
    ws.close()


def test_top_ranked_pages_matches_model(spark, data_root):
    d = os.path.join(data_root, "odd")
    model = DumpModel(load_rows(os.path.join(d, "dump_lines.parquet")))
    want, _ = model.rank()
    pos = positions(want)
    got = [(r["position"], r["title"], r["rank"], r["in_degree"]) for r in q.top_ranked_pages(spark, d).collect()]
    assert len(got) == min(100, len(want))
    for p, title, rank, indeg in got:
        assert pos[title] == p
        assert rank == pytest.approx(want[title], rel=1e-9)
        assert indeg == model.in_degree[title]


def test_links_without_a_graph_are_ranked_from_every_start(spark):
    links = [(0, 1, 2), (0, 2, 1), (1, 0, 1), (2, 0, 1), (2, 3, 4), (4, 4, 1), (4, 0, 2)]  # 3 is dangling
    degree = {v: sum(n for src, _, n in links if src == v) for v in range(5)}
    starts = {"even": [0.2] * 5, "near": [0.3, 0.2, 0.15, 0.2, 0.15]}
    edges = spark.createDataFrame(links, "src long, dst long, occ long")
    start = spark.createDataFrame([(g, v, degree[v], r) for g, ranks in starts.items() for v, r in enumerate(ranks)], "g string, v long, out_degree long, rank double")
    for hot in (None, 2):
        found = iterate_ranks(Workspace(spark, "together"), edges, start, {g: GroupRun(5) for g in starts}, hot_degree=hot)
        for g, ranks in starts.items():
            steps, moved = 0, 1.0
            while moved >= 0.001:
                spread = 0.15 / 5 + 0.85 * ranks[3] / 5
                new = [spread + 0.85 * sum(ranks[a] / degree[a] * n for a, b, n in links if b == v) for v in range(5)]
                steps, moved, ranks = steps + 1, sum(abs(a - b) for a, b in zip(new, ranks)), new
            assert found.last_step[g] == steps
            assert {r["v"]: r["rank"] for r in found.ranks.where(F.col("g") == g).collect()} == pytest.approx(dict(enumerate(ranks)), abs=1e-12)
