"""Dump reports against the brute-force model, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from surfrank.plans import dump_reports as q
from tests.model import DumpModel, capitalize, decode, load_rows, utf16

SETS = ["sf0.01", "odd"]


def data_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


@pytest.fixture(scope="module", params=SETS)
def case(request, data_root):
    d = data_dir(data_root, request.param)
    return d, DumpModel(load_rows(os.path.join(d, "dump_lines.parquet")))


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_extract_titles(spark, case):
    d, m = case
    got = {(r["shard"], r["byte_offset"]): r["title"] for r in rows(q.extract_titles(spark, d))}
    assert got == m.title


def test_link_occurrences_and_keys(spark, case):
    d, m = case
    raw = {(r["shard"], r["byte_offset"], r["ordinal"]): (r["src"], r["raw_target"])
           for r in rows(q.extract_link_occurrences(spark, d))}
    want = {(p[0], p[1], i + 1): (m.title[p], t) for p, ts in m.raw_links.items() for i, t in enumerate(ts)}
    assert raw == want
    keys = {(r["shard"], r["byte_offset"], r["ordinal"]): r["dst"] for r in rows(q.normalized_links(spark, d))}
    assert keys == {k: capitalize(decode(v[1])) for k, v in want.items()}


def test_vertices_edges_degrees(spark, case):
    d, m = case
    assert {r["title"]: r["n_lines"] for r in rows(q.vertex_set(spark, d))} == dict(m.vertices)
    assert {(r["src"], r["dst"]): r["occurrences"] for r in rows(q.resolve_edges(spark, d))} == dict(m.edges)
    outs = {r["title"]: (r["out_degree"], r["dangling"]) for r in rows(q.out_degrees(spark, d))}
    assert outs == {v: (m.out_degree[v], m.out_degree[v] == 0) for v in m.vertices}
    ins = {r["title"]: (r["in_degree"], r["linking_pages"]) for r in rows(q.in_degree_per_page(spark, d))}
    assert ins == {v: (m.in_degree[v], len(m.linking[v])) for v in m.vertices}
    hist = {r["out_degree"]: r["n_vertices"] for r in rows(q.out_degree_histogram(spark, d))}
    assert hist == dict(Counter(m.out_degree[v] for v in m.vertices))
    hist = {r["in_degree"]: r["n_vertices"] for r in rows(q.in_degree_histogram(spark, d))}
    assert hist == dict(Counter(m.in_degree[v] for v in m.vertices))


def test_adjacency_and_dangling(spark, case):
    d, m = case
    adj = {r["title"]: r["links"] for r in rows(q.page_adjacency(spark, d))}
    want = {v: [] for v in m.vertices}
    for (s, t), n in m.edges.items():
        want[s] += [t] * n
    assert adj == {v: sorted(ts) for v, ts in want.items()}
    dang = {r["title"]: r["has_link_markup"] for r in rows(q.dangling_pages(spark, d))}
    markup = Counter()
    for p, ts in m.raw_links.items():
        markup[m.title[p]] += len(ts)
    assert dang == {v: markup[v] > 0 for v in m.vertices if m.out_degree[v] == 0}


def test_graph_stats(spark, case):
    d, m = case
    (r,) = rows(q.graph_stats(spark, d))
    assert r == {
        "n_pages": m.n_pages,
        "n_untitled": len(m.lines) - m.n_pages,
        "n_vertices": len(m.vertices),
        "n_dangling": sum(1 for v in m.vertices if m.out_degree[v] == 0),
        "n_link_occurrences": sum(len(t) for t in m.raw_links.values()),
        "n_edges": sum(m.edges.values()),
    }


def test_top_pages_by_in_degree(spark, case):
    d, m = case
    got = [(r["position"], r["title"], r["in_degree"]) for r in rows(q.top_pages_by_in_degree(spark, d))]
    order = sorted(m.vertices, key=lambda v: (-m.in_degree[v], utf16(v)))[:100]
    assert sorted(got) == [(i + 1, v, m.in_degree[v]) for i, v in enumerate(order)]


def test_line_quality_reports(spark, case):
    d, m = case
    bad = {(r["shard"], r["byte_offset"]): (r["reason"], r["n_copies"]) for r in rows(q.validate_dump_lines(spark, d))}
    want = {}
    for p, line in m.lines.items():
        if p not in m.title:
            blank = all(c in " \t" for c in line)
            want[p] = ("blank" if blank else "no_title", m.copies[p])
    assert bad == want
    rep = {(r["shard"], r["byte_offset"]): r["copies"] for r in rows(q.repeated_dump_rows(spark, d))}
    assert rep == {p: c for p, c in m.copies.items() if c > 1}
    dup = {r["title"]: (r["n_lines"], r["shards"]) for r in rows(q.duplicate_title_groups(spark, d))}
    by_title = {}
    for p, t in m.title.items():
        by_title.setdefault(t, []).append(p[0])
    assert dup == {t: (len(s), sorted(set(s))) for t, s in by_title.items() if len(s) > 1}
    summary = {r["shard"]: r for r in rows(q.shard_summary(spark, d))}
    for shard in {p[0] for p in m.lines}:
        pos = [p for p in m.lines if p[0] == shard]
        r = summary[shard]
        assert r["n_lines"] == len(pos)
        assert r["n_untitled"] == sum(1 for p in pos if p not in m.title)
        assert r["n_bytes"] == sum(len(m.lines[p].encode()) + 1 for p in pos)
        assert r["n_link_occurrences"] == sum(len(m.raw_links.get(p, [])) for p in pos)
        assert r["n_reloaded_rows"] == sum(m.copies[p] - 1 for p in pos)


def test_link_reports(spark, case):
    d, m = case
    occ, linking = Counter(), {}
    for p, ts in m.links.items():
        for t in ts:
            if t not in m.vertices:
                occ[t] += 1
                linking.setdefault(t, set()).add(m.title[p])
    wanted = {r["target"]: (r["occurrences"], r["linking_pages"]) for r in rows(q.wanted_pages(spark, d))}
    assert wanted == {t: (n, len(linking[t])) for t, n in occ.items()}
    orphans = {r["title"]: r["self_links"] for r in rows(q.orphan_pages(spark, d))}
    others = {t for (s, t) in m.edges if s != t}
    assert orphans == {v: m.edges.get((v, v), 0) for v in m.vertices if v not in others}
    selfs = {r["title"]: (r["self_links"], r["out_degree"]) for r in rows(q.self_linking_pages(spark, d))}
    assert selfs == {s: (n, m.out_degree[s]) for (s, t), n in m.edges.items() if s == t}
    unl = {r["title"]: r["twin_exists"] for r in rows(q.unlinkable_titles(spark, d))}
    assert unl == {v: capitalize(v) in m.vertices for v in m.vertices if "a" <= v[0] <= "z"}


def test_markup_profile_and_entities(spark, case):
    d, m = case
    from tests.model import LINK_FULL_RE

    prof = Counter()
    targets = {}
    for p in m.title:
        for t, end in LINK_FULL_RE.findall(m.lines[p]):
            key = capitalize(decode(t))
            ending = {"|": "pipe", "#": "section", "]]": "close"}[end]
            k = (ending, key in m.vertices)
            prof[k] += 1
            targets.setdefault(k, set()).add(key)
    got = {(r["ending"], r["resolved"]): (r["occurrences"], r["distinct_targets"])
           for r in rows(q.link_markup_profile(spark, d))}
    assert got == {k: (n, len(targets[k])) for k, n in prof.items()}
    ent = {r["raw_title"]: (r["title"], r["n_lines"]) for r in rows(q.title_entity_decoding_report(spark, d))}
    want = Counter(raw for raw in m.raw_title.values() if decode(raw) != raw)
    assert ent == {raw: (decode(raw), n) for raw, n in want.items()}
