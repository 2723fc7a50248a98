"""Operators built of column functions. All addresses, pages and conversations here are made up."""

import base64
import glob
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from surfrank.llm import url_filter, warc_archive
from surfrank.llm.decontamination import drop_contaminated, find_overlaps
from surfrank.llm.hash_filter import maybe_in, membership
from surfrank.llm.preference_format import format_preferences
from surfrank.llm.sharding import rendezvous_shard, with_slots
from surfrank.llm.source_mixing import mix_sources, mixing_plan, sized, with_copies
from surfrank.llm.url_examples import labelled_urls

TURN = "conv_id long, turn int, role string, text string"


def test_site_rules_and_model(spark):
    rules = [url_filter.SiteRule("allow", "com", "/"), url_filter.SiteRule("block", "site.com", "/en/")]
    cases = {
        "http://A.Site.com/en/1?x#y": ("a.site.com", "/en/1", "site.com/en/", "block"),
        "https://mysite.com/en/": ("mysite.com", "/en/", "com/", "allow"),
        "https://site.com": ("site.com", "", None, "allow"),
        "https://site.com?q=/en/": ("site.com", "", None, "allow"),
        "http://x.com/a://b/c": ("x.com", "/a://b/c", "com/", "allow"),
        "http://lucky-casino-slots.org/en/4": ("lucky-casino-slots.org", "/en/4", None, "block"),
        "https://www.village-library.org/books": ("www.village-library.org", "/books", None, "allow"),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    model = url_filter.fit_url_model(spark.createDataFrame(labelled_urls(), "url string, label int"))
    pages = spark.createDataFrame([(u, "mine") for u in cases], "url string, rule string")
    for r in url_filter.judge_urls(pages, model, rules).collect():
        host, path, rule, verdict = cases[r["url"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert verdict in (None, r["verdict"])


def test_damaged_archive_headers_stop_the_job(spark, scratch_dir):
    rows = [(1, "http://a", b"x"), (2, "http://b", b"x"), (3, "http://c", b"y")]
    warc_archive.write_archive(spark.createDataFrame(rows, "record_id long, target_uri string, payload binary"), f"{scratch_dir}/a")
    archive = warc_archive.read_archive(spark, f"{scratch_dir}/a")
    assert warc_archive.payload_facts(archive).count() == 3
    for record, old, new in ((1, "Type: revisit", "Type: response"), (1, "record:2", "record:3"), (1, "sha1:", "sha1:A"), (3, "sha1:", "sha1:A"), (3, "WARC-Type", "X")):
        header = F.when(F.col("record_id") == record, F.replace("header", F.lit(old), F.lit(new))).otherwise(F.col("header"))
        with pytest.raises(Exception, match=f"damaged header of record {record}"):
            warc_archive.payload_facts(archive.withColumn("header", header)).collect()


def test_archive_round_trip(spark, scratch_dir):
    rows = [(1, "http://a", b"x"), (2, None, b"y\r\n\r\nz"), (5, "http://b\r\nX: 1", b"x"), (3, "c", b""), (4, "d", None), (9, "e", b"x")]
    warc_archive.write_archive(spark.createDataFrame(rows, "record_id long, target_uri string, payload binary"), f"{scratch_dir}/a")
    assert spark.read.parquet(f"{scratch_dir}/a/payloads").count() == 3
    archive = warc_archive.read_archive(spark, f"{scratch_dir}/a")
    facts = {r["record_id"]: r for r in warc_archive.payload_facts(archive).collect()}
    for key, _, payload in rows:
        payload = payload or b""
        same = max(k for k, _, p in rows if (p or b"") == payload)
        r = facts[key]
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["payload_bytes"], r["record_type"]) == (len(payload), "response" if key == same else "revisit")
        assert r["refers_to"] == (None if key == same else same)

    warc_archive.write_warc_files(archive, f"{scratch_dir}/files")
    found = {}
    for name in glob.glob(f"{scratch_dir}/files/part-*"):
        data = open(name, "rb").read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", head)[1])
            assert rest[size : size + 4] == b"\r\n\r\n"
            found[int(re.search(rb"Record-ID: <urn:record:(\d+)>", head)[1])] = rest[:size].partition(b"\r\n\r\n")[2]
            data = rest[size + 4 :]
    assert found == {k: (p or b"") if facts[k]["record_type"] == "response" else b"" for k, _, p in rows}


def test_addresses_that_hold_a_digest(spark, scratch_dir):
    rows = [(1, "http://a", b"x"), (2, "http://a?xt=urn:sha1:ABC", b"x"), (3, "http://a?xt=urn:sha1:DEF", b"x"), (4, "http://b?xt=urn:sha1:ABC", b"y"), (5, "http://b", b"y")]
    warc_archive.write_archive(spark.createDataFrame(rows, "record_id long, target_uri string, payload binary"), f"{scratch_dir}/a")
    facts = warc_archive.payload_facts(warc_archive.read_archive(spark, f"{scratch_dir}/a"))
    assert sorted((r["record_id"], r["refers_to"]) for r in facts.collect()) == [(1, 3), (2, 3), (3, None), (4, 5), (5, None)]


def test_passages_with_replaced_words(spark):
    item = "the quick brown fox jumps over a lazy dog while seven old wizards brew green tea in silence".split()
    replaced = ["new" if i % 5 == 4 else w for i, w in enumerate(item)]
    other = [f"w{i}" for i in range(60)]
    documents = [
        (1, " ".join(other + item + other)),
        (2, " ".join(other + replaced)),
        (3, " ".join(item[:8] + other)),
        (4, " ".join(other).upper()),
        (5, None),
        (6, ""),
        (7, "The QUICK brown... " + " ".join(item[3:])),
    ]
    df = spark.createDataFrame([(k, t, "x") for k, t in documents], "doc_id long, text string, seed string")
    bench = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_overlaps(df, bench).collect()) == [(1, 1), (2, 1), (7, 1)]
    clean = drop_contaminated(df, bench)
    assert clean.columns == df.columns and sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5, 6]
    assert find_overlaps(df, bench.limit(0)).count() == 0


def test_passages_from_inside_an_item(spark):
    item, other = [f"i{i}" for i in range(60)], [f"w{i}" for i in range(60)]
    cuts = [(start, size) for start in (0, 1, 16, 38) for size in range(11, 23)] + [(60 - size, size) for size in range(11, 23)]
    documents = [(k, " ".join(other[:30] + item[start : start + size] + other[30:])) for k, (start, size) in enumerate(cuts)]
    df = spark.createDataFrame(documents, "doc_id long, text string")
    found = {r["doc_id"]: r["matched_words"] for r in find_overlaps(df, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()}
    assert set(found) == {k for k, (_, size) in enumerate(cuts) if size >= 12}
    assert all(found[k] >= min(cuts[k][1], 19) for k in found)


def test_long_passages_with_many_words_replaced(spark):
    item = [f"i{i}" for i in range(60)]
    documents = [(10 * k + at, " ".join("new" if i % k == at else w for i, w in enumerate(item))) for k in (2, 3, 4, 5) for at in range(k)]
    documents += [(100, " ".join(w for i in range(0, 60, 10) for w in [*item[i : i + 5], *["new"] * 5])), (101, " ".join(item[:11] + ["new"] * 49))]
    df = spark.createDataFrame(documents, "doc_id long, text string")
    found = find_overlaps(df, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == [30, 31, 32, 40, 41, 42, 43, 50, 51, 52, 53, 54]


def test_short_items_are_found_whole(spark):
    words = [f"i{i}" for i in range(11)]
    items = [(n, " ".join(words[:n])) for n in (1, 2, 5, 8, 9, 10, 11)] + [(20, "..."), (21, ""), (22, "i3 I4, i5"), (23, "i3 i5")]
    documents = [(0, "a b c " + " ".join(words) + " d"), (1, " ".join(words[:10])), (2, "i0 i1 x i3 i4 i5"), (3, "i1 i0"), (4, "i00"), (5, None)]
    df = spark.createDataFrame(documents, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["matched_words"], r["start_word"]) for r in find_overlaps(df, bench).collect()}
    expected = {(0, n): (n, 3) for n in (1, 2, 5, 8, 9, 10, 11)} | {(1, n): (n, 0) for n in (1, 2, 5, 8, 9, 10)} | {(2, 1): (1, 0), (2, 2): (2, 0), (3, 1): (1, 1)}
    assert found == expected | {(0, 22): (3, 6), (1, 22): (3, 3), (2, 22): (3, 3)}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), ("a", "b", None, "c")[0 if i % 3 else i % 4]) for i in range(3000)] + [(-1, None, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    documents = sized(df)
    taken = with_copies(documents, mixing_plan(documents)).toPandas()
    sums = taken.assign(taken=taken["size"] * taken["copies"]).groupby("source", dropna=False).agg({"size": "sum", "taken": "sum", "target": "first"})
    assert len(taken) == len(rows) and taken["copies"].max() <= 2
    assert (sums["taken"] - sums["target"]).abs().max() <= 7
    assert (sums["target"] <= 2 * sums["size"]).all() and abs(sums["target"].sum() - 1.5 * sums["size"].sum()) < 1e-6
    mixed = mix_sources(df)
    assert mixed.columns == df.columns and mixed.count() == taken["copies"].sum()
    assert mix_sources(df.limit(0)).count() == 0


def test_a_further_shard_only_takes(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    weights = [1.0, 1.0, 2.0, 0.0]
    both = keys.select(rendezvous_shard(F.col("key"), weights).alias("old"), rendezvous_shard(F.col("key"), [*weights, 1.0]).alias("new"))
    counts = {(r["old"], r["new"]): r["count"] for r in both.groupBy("old", "new").count().collect()}
    assert all(new in (old, 4) for old, new in counts)
    share = [sum(n for (old, _), n in counts.items() if old == s) / 20_000 for s in range(4)]
    assert all(abs(a - b) < 0.02 for a, b in zip(share, [0.25, 0.25, 0.5, 0], strict=True))


def test_slots_have_no_gaps(spark):
    rows = spark.range(5000).select((F.col("id") % 2).alias("doc_id"), F.when(F.col("id") < 4000, 0).otherwise(1).alias("shard"))
    found = with_slots(rows.repartition(5)).toPandas()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])


def test_preferences_share_one_prompt(spark):
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 1, "assistant", "Hello"), (1, 2, "user", "?"), (1, 3, "assistant", "Yes<|im_end|>")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "?"), (1, 3, "assistant", None), (3, 0, "user", "a")]
    same = [(2, 0, "user", "a"), (2, None, None, None)]
    found = format_preferences(spark.createDataFrame(chosen + same, TURN), spark.createDataFrame(rejected + same, TURN))
    first, second = found.orderBy("conv_id").collect()
    assert first["prompt"] == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n?<|im_end|>\n"
    assert [tuple(p) for p in first["chosen"]] == [("<|im_start|>assistant\n", False), ("Yes< |im_end|><|im_end|>", True), ("\n", False)]
    assert [p["text"] for p in first["rejected"] if p["train"]] == ["<|im_end|>"]
    assert first["usable"] and not second["usable"] and second["chosen"] == [] and second["n_prompt_turns"] == 2


def test_filter_keeps_all_its_hashes_and_plans_short(spark):
    hashes = spark.range(30_000).select(F.xxhash64("id").alias("h")).unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS h"))
    rows = spark.range(60_000).select("id", F.array(F.xxhash64("id")).alias("keys"), membership(hashes, "h").alias("filter"))
    found = rows.select("id", F.filter("keys", lambda h: maybe_in(F.col("filter"), h)).alias("keys")).filter("size(keys) > 0")
    assert found.filter("id < 30000").count() == 30_000
    assert found.count() < 31_000
    assert len(found._jdf.queryExecution().toString()) < 20_000
