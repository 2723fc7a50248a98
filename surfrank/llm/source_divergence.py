"""Audits how the word use of each source differs from its language and from other sources.

Terms with the same count in a source and in its language always differ by the same amount, so
they form one cell. Differences are computed and ranked cell by cell, each with the number of its
terms, and only the cells at the top are expanded into terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surfrank.llm.terms import LETTERS, term_lists, term_table
from surfrank.session import Workspace

WORD_BYTES = term_table(LETTERS)
COUNTED = "lang string, source string, term string, n long, n_docs long"
# Counters are passed on when they hold so many terms, and matrices hold so many numbers.
MAX_COUNTERS = 400_000
MAX_CELLS = 1 << 20


def share_of(count: np.ndarray, total: np.ndarray, kept_terms: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / (total + 5 * kept_terms)), divided three digits at a time to stay exact."""
    rest, share = np.asarray(count) + 5, 0
    whole = np.asarray(total) + 5 * np.asarray(kept_terms)
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // whole, rest % whole
    return share + 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, summed over many documents."""
    found, documents = defaultdict(Counter), defaultdict(Counter)

    def summed() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in found.items():
            n_docs = documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(counts), pa.string()),
                    pa.array([source] * len(counts), pa.string()),
                    pa.array(list(counts), pa.binary()).cast(pa.string()),
                    pa.array(list(counts.values()), pa.int64()),
                    pa.array([n_docs[term] for term in counts], pa.int64()),
                ],
                ["lang", "source", "term", "n", "n_docs"],
            )
        found.clear()
        documents.clear()

    for batch in batches:
        langs, sources = batch["lang"].to_pylist(), batch["source"].to_pylist()
        for lang, source, text in zip(langs, sources, batch["text"].cast(pa.binary()), strict=True):
            own = set()
            for terms in term_lists(text.as_py(), WORD_BYTES):
                found[lang, source].update(terms)
                own.update(terms)
            documents[lang, source].update(own)
        if sum(map(len, found.values())) > MAX_COUNTERS:
            yield from summed()
    yield from summed()


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums the differences of all sources of a language over the terms of one task."""
    sums: dict[str, np.ndarray] = {}
    names: dict[str, list[str]] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            first = rows.iloc[0]
            names[lang] = list(first["names"])
            place = {name: i for i, name in enumerate(names[lang])}
            total = sums.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
            size = max(1, MAX_CELLS // len(place))
            for start in range(0, len(rows), size):
                block = rows.iloc[start : start + size]
                counts = np.zeros((len(block), len(place)), np.int64)
                for row, (sources, n) in enumerate(zip(block["sources"], block["counts"], strict=True)):
                    counts[row, [place[s] for s in sources]] = n
                shares = share_of(counts, np.asarray(first["totals"]), first["kept_terms"])
                for i in range(len(place)):
                    total[i] += np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
    for lang, total in sums.items():
        for source, row in zip(names[lang], total, strict=True):
            yield pd.DataFrame({"lang": lang, "source": source, "item": names[lang], "value": row})


def _top_terms(kept: DataFrame, groups: DataFrame, langs: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` terms that each source uses most beyond its language."""
    share = F.pandas_udf(lambda n, total, terms: pd.Series(share_of(n.values, total.values, terms.values)), "long")
    terms = kept.select("lang", "n_lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("s")).select(
        "lang", F.col("s.sources").alias("source"), F.col("s.counts").alias("n"), "n_lang", "term"
    )
    cells = terms.groupBy("lang", "source", "n", "n_lang").agg(F.count("*").alias("n_terms"))
    cells = cells.join(groups, ["lang", "source"]).join(langs, "lang")
    excess = share("n", "total", "kept_terms") - share("n_lang", "lang_total", "kept_terms")
    cells = cells.withColumn("value", excess).filter("value > 0")

    # Equal values of different cells are one rank step; each step has one term at least.
    steps = cells.groupBy("lang", "source", "value").agg(F.sum("n_terms").alias("n_terms"))
    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    steps = steps.withColumn("step", F.row_number().over(falling)).filter(F.col("step") <= limit)
    before = F.sum("n_terms").over(falling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_terms")
    steps = steps.withColumn("before", before).filter(F.col("before") < limit)

    chosen = cells.join(steps.select("lang", "source", "value"), ["lang", "source", "value"])
    found = terms.join(chosen.select("lang", "source", "n", "n_lang", "value"), ["lang", "source", "n", "n_lang"])
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term"))
    return found.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.alias("rank")).filter(
        F.col("rank") <= limit
    )


def source_divergence(documents: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Returns (lang, source, part, item, value, rank) for every language and source of ``documents``.

    Part ``pair`` ranks the other sources of the language by the summed difference in word use; part
    ``term`` has the ``top_terms`` terms that the source uses most beyond the language as a whole.
    Shares are smoothed and counted in billionths. Only terms in ``min_docs`` documents of the
    language count. Null texts, languages and sources count as empty strings; a source without terms
    is compared too. Documents are counted row by row, so repeated rows count each time. The pair
    part holds one number for each two sources of a language, here and in memory.
    """
    blank = F.lit("")
    rows = documents.select(*[F.coalesce(name, blank).alias(name) for name in ("lang", "source", "text")])
    work = Workspace(documents.sparkSession, "divergence")
    by_source = rows.mapInArrow(_count_terms, COUNTED).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    kept = (
        by_source.groupBy("lang", "term")
        .agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("s"))
        .filter(F.col("n_docs") >= min_docs)
        .select("lang", "term", "n_lang", F.col("s.source").alias("sources"), F.col("s.n").alias("counts"))
    )
    kept = work.materialize(kept, "kept")

    used = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("s"))
    totals = used.groupBy("lang", F.col("s.sources").alias("source")).agg(F.sum("s.counts").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    groups = work.materialize(groups, "groups")
    langs = kept.groupBy("lang").agg(F.sum("n_lang").alias("lang_total"), F.count("*").alias("kept_terms"))

    listed = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("g"))
    listed = listed.join(langs, "lang").select("lang", F.col("g.source").alias("names"), F.col("g.total").alias("totals"), "kept_terms")
    sums = kept.select("lang", "sources", "counts").join(listed, "lang").mapInPandas(_pair_sums, "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
    return pairs.unionByName(_top_terms(kept, groups, langs, top_terms))
