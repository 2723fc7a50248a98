"""Feed upserts and saved-run jobs against direct Python computations over the same tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from surfrank.plans import feed_jobs as fj
from surfrank.plans import saved_runs as sr
from tests.model import DumpModel, load_rows, utf16

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def feed_model(d):
    revs = {}
    for r in load_rows(os.path.join(d, "page_updates.parquet")):
        revs[r["rev_id"]] = r
    winners = {}
    counts = Counter(r["page_title"] for r in revs.values())
    for r in revs.values():
        if r["event_ts"] is None:
            continue
        key = (r["event_ts"], r["rev_id"])
        cur = winners.get(r["page_title"])
        if cur is None or key > (cur["event_ts"], cur["rev_id"]):
            winners[r["page_title"]] = r
    return revs, winners, counts


def test_winners_and_upsert(spark, folder):
    revs, winners, counts = feed_model(folder)
    got = {r["page_title"]: (r["rev_id"], r["action"], r["revisions"])
           for r in fj.latest_revision_per_title(spark, folder).collect()}
    assert got == {t: (w["rev_id"], w["action"], counts[t]) for t, w in winners.items()}
    m = DumpModel(load_rows(os.path.join(folder, "dump_lines.parquet")))
    want = Counter()
    for p, t in m.title.items():
        if t not in winners:
            want[(t, m.lines[p], None, "dump")] += 1
    for t, w in winners.items():
        if w["action"] != "delete":
            want[(t, w["line"], w["rev_id"], "feed")] += 1
    merged = Counter((r["title"], r["line"], r["rev_id"], r["source"])
                     for r in fj.apply_page_updates(spark, folder).collect())
    assert merged == want
    deleted = {r["page_title"]: r["dump_lines_removed"] for r in fj.deleted_titles_report(spark, folder).collect()}
    per_title = Counter(m.title.values())
    assert deleted == {t: per_title[t] for t, w in winners.items() if w["action"] == "delete"}


def test_feed_reports(spark, folder):
    revs, _, counts = feed_model(folder)
    late = {r["rev_id"]: r["lag_seconds"] for r in fj.late_revision_report(spark, folder).collect()}
    want = {}
    for r in revs.values():
        if r["event_ts"] is not None:
            lag = r["arrival_ts"] - r["event_ts"]
            if lag.total_seconds() > 3600:
                want[r["rev_id"]] = int(lag.total_seconds() // 1)
    assert late == want
    top = [(r["position"], r["page_title"], r["revisions"]) for r in fj.most_edited_titles(spark, folder).collect()]
    order = sorted(counts, key=lambda t: (-counts[t], utf16(t)))[:20]
    assert sorted(top) == [(i + 1, t, counts[t]) for i, t in enumerate(order)]


def test_rerank_matches_model(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = [{"shard": r["source"], "byte_offset": i, "line": r["line"]}
            for i, r in enumerate(fj.apply_page_updates(spark, d).collect())]
    want, _ = DumpModel(rows).rank()
    got = {r["title"]: r["rank"] for r in fj.rerank_after_updates(spark, d).collect()}
    assert set(got) == set(want)
    for t in want:
        assert got[t] == pytest.approx(want[t], rel=1e-9)
    warm = {r["title"]: r["rank"] for r in fj.warm_start_rerank_after_updates(spark, d).collect()}
    assert set(warm) == set(want)
    # a different start converges to the same fixed point within the stopping tolerance
    assert sum(abs(warm[t] - want[t]) for t in want) < 0.01


def state_model(d):
    snaps = {}
    for r in load_rows(os.path.join(d, "run_snapshots.parquet")):
        snaps[(r["run_name"], r["snapshot"])] = r
    lines = defaultdict(list)
    for r in load_rows(os.path.join(d, "state_lines.parquet")):
        lines[(r["run_name"], r["snapshot"])].append(r["line"])
    return snaps, lines


def parse(line):
    title, rest = line.split("\t", 1)
    parts = rest.split("|")
    return title, float(parts[0]), parts[1:]


def step_once(state, damping=0.85):
    n = len(state)
    dmass = sum(r for r, links in state.values() if not links)
    inbound = defaultdict(float)
    for t, (r, links) in state.items():
        for x in links:
            inbound[x] += r / len(links)
    new = {t: ((1.0 - damping) / n + damping * (inbound[t] + dmass / n), links) for t, (r, links) in state.items()}
    delta = sum(abs(new[t][0] - state[t][0]) for t in state)
    return new, delta


def test_saved_runs(spark, folder):
    snaps, lines = state_model(folder)
    committed = {k: v for k, v in snaps.items() if v["committed"]}
    resume = {}
    for (run, snap), v in committed.items():
        step = int(snap[4:])
        if run not in resume or step > resume[run][0]:
            resume[run] = (step, snap, v["max_iter"] if v["max_iter"] is not None else 30)
    got = {(r["run_name"], r["snapshot"], r["title"]): (r["rank"], r["links"])
           for r in sr.read_state_snapshot(spark, folder).collect()}
    want = {}
    for (run, snap) in committed:
        for line in lines[(run, snap)]:
            t, rank, links = parse(line)
            want[(run, snap, t)] = (rank, links)
    assert got == want
    written = Counter((r["run_name"], r["snapshot"], r["line"]) for r in sr.write_state_snapshot(spark, folder).collect())
    assert written == Counter((run, snap, line) for (run, snap) in committed for line in set(lines[(run, snap)]))
    step_rows = {(r["run_name"], r["title"]): (r["rank"], r["step"], r["l1_delta"])
                 for r in sr.rank_state_step(spark, folder).collect()}
    resumed = {(r["run_name"], r["title"]): (r["rank"], r["last_step"], r["converged"])
               for r in sr.resume_ranking_from_state(spark, folder).collect()}
    for run, (step, snap, cap) in resume.items():
        state = {}
        for line in lines[(run, snap)]:
            t, rank, links = parse(line)
            state[t] = (rank, links)
        new, delta = step_once(state)
        for t in state:
            r, s, dl = step_rows[(run, t)]
            assert r == pytest.approx(new[t][0], rel=1e-12) and s == step + 1 and dl == pytest.approx(delta, rel=1e-9)
        cur, k, conv = state, step, False
        while k < cap and not conv:
            cur, d = step_once(cur)
            k += 1
            conv = d < 0.001
        for t in state:
            r, s, c = resumed[(run, t)]
            assert r == pytest.approx(cur[t][0], rel=1e-9) and s == k and c == conv
    latest = {r["run_name"]: (r["snapshot"], r["step"], r["n_lines"], r["cap"], r["finished"])
              for r in sr.latest_committed_snapshots(spark, folder).collect()}
    runs = {run for run, _ in snaps}
    for run in runs:
        if run in resume:
            step, snap, cap = resume[run]
            assert latest[run] == (snap, step, len(lines[(run, snap)]), cap, step >= cap)
        else:
            assert latest[run][:3] == (None, None, None)
    discard = {(r["run_name"], r["snapshot"]): (r["n_lines"], r["newer_than_committed"])
               for r in sr.discard_uncommitted_snapshots(spark, folder).collect()}
    for (run, snap), v in snaps.items():
        if not v["committed"]:
            top = resume.get(run, (-1,))[0]
            assert discard[(run, snap)] == (len(lines[(run, snap)]), int(snap[4:]) > top)
    ranking = {(r["run_name"], r["position"]): r["line"] for r in sr.write_ranking_text(spark, folder).collect()}
    for run, (step, snap, cap) in resume.items():
        parsed = [parse(x) for x in set(lines[(run, snap)])]
        order = sorted(parsed, key=lambda p: (-p[1], utf16(p[0])))
        for i, (t, rank, _) in enumerate(order, start=1):
            assert ranking[(run, i)].split("\t") == [t, ranking[(run, i)].split("\t")[1]]
            assert float(ranking[(run, i)].split("\t")[1]) == rank


def test_warm_start_needs_no_more_steps_than_a_cold_start(spark, data_root):
    from surfrank.plans.ranking_job import rank_dump

    d = os.path.join(data_root, "sf0.1")
    cold = rank_dump(spark, fj._merged_dump(spark, d)).steps
    warm = {r["steps"] for r in fj.warm_start_rerank_after_updates(spark, d).select("steps").distinct().collect()}
    assert len(warm) == 1 and warm.pop() <= cold
