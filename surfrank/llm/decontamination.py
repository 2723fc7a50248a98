"""Finds passages of benchmark items in documents, also where single words were replaced.

Spaced seeds hash only some of the words in a window: a fixed mask leaves positions out, so
a replaced word there does not matter. Windows of documents and of benchmark items with the
same hash are hits. Around each hit, both texts are laid side by side, and the stretch with the
most equal words counts. Items too short for that are searched for whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.llm.hash_filter import maybe_in, membership

# 1: the word counts; 0: it is ignored. The first mask finds passages with every fifth word
# replaced, the second one those with every third, the last one those with every fourth.
MASKS = ("111101111", "11011011011", "11101110111")
# Long texts are searched in blocks of so many words, which bounds what a row holds.
BLOCK = 4096


class Overlap(NamedTuple):
    """A hit counts if enough words agree in a stretch over it, up to ``reach`` words to both sides.

    From ``loose_words`` equal words on, ``loose_percent`` is enough: so many do not agree by chance.
    """

    reach: int = 8
    min_percent: int = 80
    min_words: int = 12
    loose_percent: int = 66
    loose_words: int = 18


def _words(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits; empty for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.hash(w))


def _seed(words: Column, start: Column, mask: str) -> Column:
    return F.xxhash64(F.lit(mask), *[F.get(words, start + i) for i, used in enumerate(mask) if used == "1"])


def _whole(words: Column) -> Column:
    """Hash of all words of a short item."""
    return F.xxhash64(F.size(words), words)


def _windows(starts: Column, last: Column, seed: Callable[[Column], Column]) -> Column:
    """Start and seed of every window at ``starts``, up to ``last``."""
    return F.transform(F.filter(starts, lambda i: i <= last), lambda i: F.struct(i.alias("start"), seed(i).alias("seed")))


def _around(words: Column, start: Column, reach: int) -> Column:
    """Words from ``reach`` before ``start`` on, and how many of them come before it."""
    before = F.least(start, F.lit(reach))
    length = reach + max(map(len, MASKS)) + reach
    return F.struct(before.alias("before"), F.slice(words, start - before + 1, F.lit(length)).alias("words"))


def _blocks(texts: DataFrame, reach: int) -> DataFrame:
    """Cuts ``words`` into blocks of bounded size, each with the words around it that its hits need.

    Windows that start at ``first`` or up to BLOCK - 1 words later belong to the block; ``offset`` is
    the place of its first word in the text.
    """
    words = F.col("words")

    def block(start: Column) -> Column:
        offset = F.greatest(start - reach, F.lit(0))
        length = start - offset + BLOCK + max(map(len, MASKS)) + reach
        return F.struct(offset.alias("offset"), (start - offset).alias("first"), F.slice(words, offset + 1, length).alias("words"))

    cut = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(BLOCK)), block)
    return texts.select("id", F.explode(cut).alias("block")).select("id", "block.*")


def _pairs(words: Column) -> Column:
    """Hash of every word with the next one, in order."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.hash(a, b).cast("long"))


def _seeds(
    texts: DataFrame,
    reach: int,
    lengths: Iterable[int] = (),
    together: Column | None = None,
    wanted: Column | None = None,
) -> DataFrame:
    """One row for each seed of ``texts`` (id, words), or for those that the filter ``wanted`` lets through.

    Besides the masks' seeds, these are hashes of all windows of the given ``lengths``. Every mask
    counts its first two words, so windows are hashed only where the filter ``together`` has these as a pair.
    """
    words, blocks = F.col("words"), _blocks(texts, reach)
    own = lambda i: (i >= F.col("first")) & (i < F.col("first") + BLOCK)
    met = lambda pair: F.lit(True) if together is None else maybe_in(F.col("together"), pair, probes=1)
    blocks = blocks if together is None else blocks.withColumn("together", together)
    blocks = blocks.withColumn("starts", F.array_compact(F.transform(_pairs(words), lambda pair, i: F.when(met(pair) & own(i), i))))
    seeds = [(len(mask), lambda i, mask=mask: _seed(words, i, mask)) for mask in MASKS]
    seeds += [(n, lambda i, n=n: _whole(F.slice(words, i + 1, F.lit(n)))) for n in lengths if n > 1]
    found = [_windows(F.col("starts"), F.size(words) - n, seed) for n, seed in seeds]
    if 1 in lengths:  # a single word has no next one to be tested with
        every = F.array_compact(F.transform(words, lambda _, i: F.when(own(i), i)))
        found.append(_windows(every, F.size(words) - 1, lambda i: _whole(F.slice(words, i + 1, F.lit(1)))))
    found = F.concat(*found)
    if wanted is not None:
        blocks = blocks.withColumn("wanted", wanted)
        found = F.filter(found, lambda w: maybe_in(F.col("wanted"), w["seed"]))
    hits = blocks.select("id", "offset", "words", F.explode(found).alias("hit"))
    return hits.select("id", "hit.seed", (F.col("offset") + F.col("hit.start")).alias("start"), _around(words, F.col("hit.start"), reach).alias("around"))


def _most_equal(equal: Column, hit: Column, limits: Overlap) -> Column:
    """Most equal words in any stretch over position ``hit`` in which a large enough share of the words agrees."""
    counts = F.aggregate(equal, F.array(F.lit(0)), lambda seen, same: F.concat(seen, F.array(F.element_at(seen, -1) + same.cast("int"))))

    def best(upto: Column) -> Column:
        def between(first: Column, end: Column) -> Column:
            n = F.get(upto, end) - F.get(upto, first)
            percent = F.when(n >= limits.loose_words, limits.loose_percent).otherwise(limits.min_percent)
            return F.when(100 * n >= percent * (end - first), n)

        ends = F.sequence(hit + 1, F.size(upto) - 1)
        return F.array_max(F.transform(F.sequence(F.lit(0), hit), lambda first: F.array_max(F.transform(ends, lambda end: between(first, end)))))

    # A lambda's argument is computed once, a column once for each mention.
    return F.get(F.transform(F.array(counts), best), 0)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: Overlap = Overlap(),
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Returns (doc_id, item_id, matched_words, start_word) for each document that holds a passage of an item.

    ``matched_words`` is the best count in one stretch; ``start_word`` is its first hit. An
    item with fewer words than ``min_words`` or than any mask is found where all its words stand in
    a row, even if it is a single common word. Whole texts are compared; null texts hold nothing.
    """
    items = benchmark.select(F.col(item_id).alias("id"), _words(F.col(text)).alias("words")).filter(F.size("words") > 0).distinct()
    is_short = F.size("words") < max(limits.min_words, min(map(len, MASKS)))
    together = membership(items.select(F.explode(_pairs(F.col("words"))).alias("pair")), "pair", probes=1)
    short = items.filter(is_short).withColumn("n", F.size("words"))
    lengths = sorted(r["n"] for r in short.select("n").distinct().collect())
    short = short.select("id", _whole(F.col("words")).alias("seed"), _around(F.col("words"), F.lit(0), limits.reach).alias("around"), "n")
    items = _seeds(items.filter(~is_short), limits.reach).drop("start").withColumn("n", F.lit(None).cast("int")).unionByName(short)
    items = items.select(F.col("id").alias("item"), "seed", F.col("around").alias("other"), F.col("n").alias("whole"))
    texts = documents.select(F.col(doc_id).alias("id"), _words(F.col(text)).alias("words"))
    hits = _seeds(texts, limits.reach, lengths, together, membership(items, "seed"))

    both = hits.join(items, "seed").withColumn("before", F.least("around.before", "other.before"))
    side = lambda name: F.slice(F.col(f"{name}.words"), F.col(f"{name}.before") - F.col("before") + 1, F.size(f"{name}.words"))
    both = both.select("id", "item", "start", "before", "whole", side("around").alias("a"), side("other").alias("b"))
    equal = F.zip_with("a", "b", lambda a, b: F.coalesce(a == b, F.lit(False)))
    both = both.withColumn("matched", _most_equal(equal, F.col("before"), limits))
    return (
        both.filter(F.col("matched") >= F.coalesce("whole", F.lit(limits.min_words)))
        .groupBy(F.col("id").alias(doc_id), F.col("item").alias(item_id))
        .agg(F.max("matched").alias("matched_words"), F.min("start").alias("start_word"))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, limits: Overlap = Overlap(), doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents, with their own columns, in which no passage of the benchmark was found."""
    # Id and text together tell rows apart that share an id or have none.
    key = F.xxhash64(F.col(doc_id), F.col(text))
    found = find_overlaps(documents.select(key.alias("_key"), F.col(text).alias("text")), benchmark, limits, "_key")
    return documents.withColumn("_key", key).join(found.select("_key").distinct(), "_key", "left_anti").select(*documents.columns)
