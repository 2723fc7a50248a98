"""Text layouts: extraction cases, Java double text, state and ranking files."""

from __future__ import annotations

import glob

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surfrank.functions import (
    capitalize_leading_ascii,
    decode_entities,
    raw_link_targets,
    raw_title,
    with_java_double_text,
)
from surfrank.sources.ranking_text import format_ranking_lines, write_ranking
from surfrank.sources.state_text import format_state_lines, parse_state_lines, read_state, write_state


def java_text(x: float) -> str:
    """Java's Double.toString layout from Python's shortest repr (a test-side model)."""
    if x == 0:
        return "0.0"
    sign = "-" if x < 0 else ""
    m, e = f"{abs(x):.17e}".split("e")
    r = repr(abs(x))
    # shortest digits from repr
    if "e" in r:
        mant, exp = r.split("e")
        exp = int(exp)
    else:
        mant, exp = r, 0
    if "." in mant:
        ip, fp = mant.split(".")
    else:
        ip, fp = mant, ""
    digits = (ip + fp).lstrip("0")
    lead = len(ip.lstrip("0")) if ip.strip("0") else -(len(fp) - len(fp.lstrip("0")))
    e10 = exp + (lead - 1 if ip.strip("0") else lead - 1)
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if e10 >= 0:
            ipart = digits[: e10 + 1].ljust(e10 + 1, "0")
            fpart = digits[e10 + 1:] or "0"
        else:
            ipart, fpart = "0", "0" * (-e10 - 1) + digits
        return f"{sign}{ipart}.{fpart}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e10}"


def test_java_text_model_examples():
    assert [java_text(v) for v in [9.999e-4, 6.0e-5, 0.001, 1e7, 9999999.0, 0.5, 1e23, 123.25]] == [
        "9.999E-4", "6.0E-5", "0.001", "1.0E7", "9999999.0", "0.5", "1.0E23", "123.25"]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=1e-12, max_value=1e9, allow_nan=False), min_size=200, max_size=200))
def test_java_double_text_matches_model(spark, values):
    extra = [9.999e-4, 6.0e-5, 0.001, 1e7, 9999999.0, 1e23, 2e23, 0.3, 1 / 3, 6.0369114662385385e-5, 5e-324,
             1.7976931348623157e308, -2.5, 0.0, 100.0, 1e-3 - 1e-19]
    vals = values + extra
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r["t"] for r in with_java_double_text(df, "x", "t").collect()]
    assert got == [java_text(v) for v in vals]
    assert all(float(t) == v for t, v in zip(got, vals))


F2_TITLES = [("<title>A</title><title>B</title>", "A"), ("<title>iPod</title>", "iPod"),
             ("<title></title><title>B</title>", "</title><title>B"), ("<title></title>", ""), ("", "")]
F2_LINKS = [
    ("[[B]]", ["B"]), ("[[B]][[B]]", ["B", "B"]), ("[[B|x]]", ["B"]), ("[[B#s|x]]", ["B"]), ("[[#s]]", ["#s"]),
    ("[[|x]]", ["|x"]), ("[[]] x [[B]]", ["]] x [[B"]), ("[[File:a.png|thumb|[[B]]]]", ["File:a.png", "B"]),
    ("[[A [[B]]", ["A [[B"]), ("[[[B]]]", ["[B"]), ("[[A&#39;s]]", ["A&"]), ("[[B|open", ["B"]), ("[[B", []),
    ("[[ B ]]", [" B "]), ("[[a_b]]", ["a_b"]), ("[[A\u0085B]]", []),
]
F2_ENTITIES = [("&lt;&gt;&amp;&quot;&apos;", "<>&\"'"), ("&amp;lt;", "&lt;"), ("&amp;amp;", "&amp;"),
               ("&amp;quot;", '"'), ("&amp;apos;", "'"), ("&nbsp;", "&nbsp;")]
F2_CAPS = [("a", "A"), ("iPod nano", "IPod nano"), ("élan", "élan"), ("1st", "1st"), ("", "")]


def test_extraction_cases(spark):
    t = spark.createDataFrame(F2_TITLES, "line string, want string")
    assert all(r["got"] == r["want"] for r in t.select(raw_title(F.col("line")).alias("got"), "want").collect())
    links = spark.createDataFrame(F2_LINKS, "line string, want array<string>")
    for r in links.select(raw_link_targets(F.col("line")).alias("got"), "want").collect():
        assert r["got"] == r["want"]
    ent = spark.createDataFrame(F2_ENTITIES, "s string, want string")
    assert all(r[0] == r[1] for r in ent.select(decode_entities(F.col("s")), "want").collect())
    caps = spark.createDataFrame(F2_CAPS, "s string, want string")
    assert all(r[0] == r[1] for r in caps.select(capitalize_leading_ascii(F.col("s")), "want").collect())


def test_state_round_trip_and_ranking_bytes(spark, scratch_dir):
    lines = ["A\t0.25|B|B|Say \"hi\"", "B\t9.999E-4|A", "Say \"hi\"\t0.5"]
    state = parse_state_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    rows = {r["title"]: (r["rank"], r["links"]) for r in state.collect()}
    assert rows == {"A": (0.25, ["B", "B", 'Say "hi"']), "B": (9.999e-4, ["A"]), 'Say "hi"': (0.5, [])}
    again = {r["line"] for r in format_state_lines(state.drop("line")).collect()}
    assert again == set(lines)
    write_state(state.drop("line"), f"{scratch_dir}/state")
    back = {r["title"]: (r["rank"], r["links"]) for r in read_state(spark, f"{scratch_dir}/state").collect()}
    assert back == rows
    ranking = spark.createDataFrame([("A", 0.25, 2), ("B", 9.999e-4, 3), ('Say "hi"', 0.5, 1)],
                                    "title string, rank double, position bigint")
    write_ranking(ranking, f"{scratch_dir}/final")
    files = sorted(glob.glob(f"{scratch_dir}/final/part-*"))
    assert len(files) == 1
    with open(files[0], "rb") as fh:
        assert fh.read() == b'Say "hi"\t0.5\nA\t0.25\nB\t9.999E-4\n'


def test_tabs_and_pipes_are_rejected(spark):
    bad = spark.createDataFrame([("A\tB", 0.5, ["C"])], "title string, rank double, links array<string>")
    with pytest.raises(Exception):
        format_state_lines(bad).collect()
    bad_link = spark.createDataFrame([("A", 0.5, ["C|D"])], "title string, rank double, links array<string>")
    with pytest.raises(Exception):
        format_state_lines(bad_link).collect()
    with pytest.raises(Exception):
        format_ranking_lines(spark.createDataFrame([("A\tB", 0.5)], "title string, rank double")).collect()
