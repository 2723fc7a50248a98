import datetime as dt
from collections import Counter, defaultdict

import pytest

from surfrank.operators.extract import label_meanings
from surfrank.operators.history import pages_at, page_versions
from surfrank.plans import dump_reports, feed_jobs
from tests.model import LINK_RE, DumpModel, capitalize, decode, load_rows


def versions_of(model: DumpModel, feed: list[dict]) -> Counter:
    by_title = defaultdict(dict)
    for row in feed:
        if row["event_ts"] is not None:
            by_title[row["page_title"]][row["rev_id"]] = row
    found = Counter()
    first = {}
    for title, revisions in by_title.items():
        ordered = sorted(revisions.values(), key=lambda r: (r["event_ts"], r["rev_id"]))
        first[title] = ordered[0]["event_ts"]
        for row, after in zip(ordered, [*ordered[1:], None], strict=True):
            if row["action"] != "delete":
                found[title, row["rev_id"], row["line"], row["event_ts"], after and after["event_ts"]] += 1
    for place, title in model.title.items():
        found[title, None, model.lines[place], None, first.get(title)] += 1
    return found


def naive(moment):
    return moment and moment.replace(tzinfo=None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_version_history(spark, data_root, folder):
    model = DumpModel(load_rows(f"{data_root}/{folder}/dump_lines.parquet"))
    want = versions_of(model, load_rows(f"{data_root}/{folder}/page_updates.parquet"))
    rows = feed_jobs.page_version_history(spark, f"{data_root}/{folder}").toPandas().astype(object)
    rows = rows.where(rows.notna(), None)
    got = Counter((t, r, line, a and a.to_pydatetime(), b and b.to_pydatetime()) for t, r, line, a, b in rows.itertuples(index=False))
    assert got == Counter({(t, r, line, naive(a), naive(b)): n for (t, r, line, a, b), n in want.items()})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_present_versions_are_the_updated_dump(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    present = feed_jobs.page_version_history(spark, path).where("valid_to is null").select("title", "line", "rev_id")
    merged = feed_jobs.apply_page_updates(spark, path).select("title", "line", "rev_id")
    assert Counter(map(tuple, present.collect())) == Counter(map(tuple, merged.collect()))


def test_pages_at_a_moment(spark):
    dump = spark.createDataFrame([("a", 0, "<title>X</title>")], "shard string, byte_offset long, line string")
    day = lambda n: dt.datetime(2026, 3, n)
    feed = spark.createDataFrame(
        [(2, "X", "edit", day(2), "two"), (3, "X", "delete", day(5), None), (4, "X", "create", day(5), "four"), (5, "X", "edit", None, "lost")],
        "rev_id long, page_title string, action string, event_ts timestamp, line string")
    versions = page_versions(dump, feed)
    lines = lambda moment: [r["line"] for r in pages_at(versions, moment).collect()]
    assert lines(day(1)) == ["<title>X</title>"]
    assert lines(day(2)) == lines(day(4)) == ["two"]
    assert lines(day(5)) == ["four"]
    assert page_versions(dump.limit(0), feed.limit(0)).count() == 0


def meanings(model: DumpModel) -> dict:
    found = Counter()
    for place in model.title:
        line = model.lines[place]
        for match in LINK_RE.finditer(line):
            title = capitalize(decode(match[1]))
            end = line.find("]]", match.end(1))
            if end >= 0 and title in model.vertices:
                pipe = line.find("|", match.end(1), end)
                found[decode(line[pipe + 1 if pipe >= 0 else match.start(1) : end]), title] += 1
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_label_meanings(spark, data_root, folder):
    want = meanings(DumpModel(load_rows(f"{data_root}/{folder}/dump_lines.parquet")))
    totals = Counter()
    for (label, _), n in want.items():
        totals[label] += n
    rows = dump_reports.link_label_meanings(spark, f"{data_root}/{folder}").collect()
    assert {(r["label"], r["title"]): r["occurrences"] for r in rows} == want
    assert len(rows) == len(want)
    assert all(r["share"] == pytest.approx(r["occurrences"] / totals[r["label"]]) for r in rows)


def test_labels_of_nested_unclosed_and_empty_links(spark):
    line = "<title>Oslo</title>[[Oslo#Port|the &amp; harbour]] [[Oslo#Port]] [[oslo]] [[Oslo|]] [[Oslo|a [[Oslo|b]] c]] [[Gone|x]] [[Oslo|open"
    dump = spark.createDataFrame([("a", 0, line), ("a", 0, line)], "shard string, byte_offset long, line string")
    got = {r["label"]: r["occurrences"] for r in label_meanings(dump).collect()}
    assert got == {"the & harbour": 1, "Oslo#Port": 1, "oslo": 1, "": 1, "a [[Oslo|b": 1, "b": 1}
