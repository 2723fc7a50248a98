"""Finds near-duplicate documents with b-bit MinHash and confirms every link on full sets.

A text becomes the set of its hashed word shingles. 192 minima of that set make 32 band
keys; documents that share a key are candidates. Candidates get 1,024 further minima, of
which only the low two bits are kept, packed into 32 numbers. Counting unequal bits gives
the similarity of a candidate pair, corrected for chance agreement. Pairs that pass are
confirmed on the full shingle sets.

Documents with equal sets stand behind one representative throughout. Within a band key,
documents are first compared with one member only: once with a randomly drawn one, once
with the one that shares most keys. What is connected then
needs no more pairs, so only pairs between still separate components are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.llm.components import connected_components
from surfrank.llm.hash_filter import maybe_in, membership
from surfrank.session import Workspace

BANDS, ROWS = 32, 6
SIGNED, BITS = 1024, 2
PLANE = SIGNED // 64  # numbers that hold one bit of every minimum
MARGIN = 0.06  # a pair's estimate lies further below its similarity once in about 30,000 pairs
_random = np.random.default_rng(20240229)
FACTORS = _random.integers(1 << 31, dtype=np.uint32, size=BANDS * ROWS + SIGNED) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(1 << 32, dtype=np.uint32, size=BANDS * ROWS + SIGNED)
FOR_BANDS, FOR_SIGNATURE = slice(0, BANDS * ROWS), slice(BANDS * ROWS, None)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Similarity(NamedTuple):
    """Documents are linked from ``percent`` Jaccard similarity of ``words``-word shingles on."""

    words: int = 5
    percent: int = 80


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * SPREAD
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a whole text.

    A-Z are lower-cased; words are what ASCII white space separates. A text with fewer
    words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    n = min(words, len(h))
    total = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        total = _mix(total + h[i : len(h) - n + 1 + i])
    return np.unique(total)


def minima(hashes: np.ndarray, which: slice) -> np.ndarray:
    """The smallest value of the set under each of the permutations ``which``."""
    factors, offsets = FACTORS[which], OFFSETS[which]
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(keys), 512):
        part = keys[start : start + 512, None] * factors
        part += offsets
        np.minimum(low, part.min(axis=0), out=low)
    return low


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key for each band of minima."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in minima(hashes, FOR_BANDS).reshape(BANDS, ROWS).T:
        key = _mix(key + column)
    return key.view(np.int64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low bits of (mixed) minima, packed plane by plane."""
    mixed = _mix(minima(hashes, FOR_SIGNATURE).astype(np.uint64))
    planes = [np.packbits((mixed >> np.uint64(40 + b)).astype(np.uint8) & 1).view(np.int64) for b in range(BITS)]
    return np.concatenate(planes)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures, corrected for bits that agree by chance."""
    unequal = F.lit(0)
    for word in range(PLANE):
        differ = F.lit(0).cast("long")
        for plane in range(BITS):
            at = plane * PLANE + word
            differ = differ.bitwiseOR(a[at].bitwiseXOR(b[at]))
        unequal = unequal + F.bit_count(differ)
    chance = 1 / (1 << BITS)
    return (1 - unequal / SIGNED - chance) / (1 - chance)


def _signatures(documents: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """(id, n_shingles, set_id, keys); documents without words have a set_id of their own."""

    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text_ in texts:
                hashes = shingles(text_, words)
                keys = band_keys(hashes) if len(hashes) else []
                rows.append((len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(), keys))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_id", "keys"])

    schema = "n_shingles long, set_id binary, keys array<long>"
    found = documents.select(F.col(doc_id).alias("id"), F.pandas_udf(signed, schema)(F.col(text)).alias("s")).select("id", "s.*")
    alone = F.concat(F.lit(b"-"), F.col("id").cast("string").cast("binary"))
    return found.withColumn("set_id", F.when(F.col("n_shingles") == 0, alone).otherwise(F.col("set_id")))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("hashes").alias("set_b")), "b"
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.filter(100 * common >= percent * union).select("a", "b")


def _grouped(members: DataFrame, links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """The members of band keys that hold several components so far, with these components."""
    known = connected_components(links, work, f"{name}_components")
    labelled = members.join(known.withColumnRenamed("component", "c"), "id", "left").withColumn("c", F.coalesce("c", "id"))
    labelled = work.materialize(labelled.select("key", "id", "bits", "keys", "c"), f"{name}_labelled")
    apart = labelled.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high")).filter("low < high")
    return labelled.join(apart.select("key"), "key")


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Returns (doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    ``component_id`` is the smallest id that links reach; ``kept`` marks the document with
    that id. Documents without words are linked with nothing. Rows that repeat an id are
    one document with several texts. A row with a null id is linked with nothing and kept.
    """
    work = Workspace(documents.sparkSession, "near_duplicates")
    signed = work.materialize(_signatures(documents, doc_id, text, similarity.words), "signatures")

    # One representative for each distinct set; one row for each set leaves a task.
    one = signed.filter("id is not null and n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"))
    owners = work.materialize(one, "representatives")
    chosen = signed.select("id", "set_id", "keys").join(owners, ["set_id", "id"]).dropDuplicates(["set_id"])
    keyed = chosen.select("id", F.explode("keys").alias("key"))
    shared = work.materialize(keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "shared_keys")
    held = chosen.select("id", "keys", membership(shared, "key").alias("filter"))
    held = held.select("id", F.filter("keys", lambda key: maybe_in(F.col("filter"), key)).alias("keys"))
    held = held.select("id", "keys", F.explode("keys").alias("key")).join(shared, "key")
    held = work.materialize(held, "shared_members")

    # Shingle sets and signatures of all candidates, read from their texts once.
    candidates = work.materialize(held.select("id").distinct().withColumn("h", F.xxhash64("id")), "candidates")

    def full(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(text_, similarity.words) for text_ in texts]
        return pd.DataFrame({"hashes": [s.view(np.int64) for s in sets], "bits": [signature(s) for s in sets]})

    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), membership(candidates, "h").alias("filter"))
    texts = texts.filter(maybe_in(F.col("filter"), F.xxhash64("id")))
    sets = texts.select("id", F.pandas_udf(full, "hashes array<long>, bits array<long>")("text").alias("s")).select("id", "s.*")
    sets = work.materialize(sets.join(candidates.select("id"), "id", "left_semi"), "sets")

    enough = similarity.percent / 100 - MARGIN
    links = None
    apart = held.join(sets.select("id", "bits"), "id").withColumn("c", F.col("id"))
    for name, first in (("random", F.xxhash64("id", "key")), ("central", F.struct(-F.size("keys"), "id"))):
        centres = apart.groupBy("key").agg(F.min_by(F.struct("id", "bits", "c"), first).alias("centre"))
        near = apart.join(centres, "key").filter("c != centre.c")
        near = near.withColumn("estimate", estimated_similarity(F.col("bits"), F.col("centre.bits")))
        nearest = near.filter(F.col("estimate") >= enough).groupBy("id").agg(F.max_by("centre.id", "estimate").alias("b"))
        found = _confirmed(nearest.withColumnRenamed("id", "a"), sets, similarity.percent)
        links = work.materialize(links.unionByName(found) if links else found, f"links_{name}")
        apart = work.materialize(_grouped(apart.drop("c"), links, work, name), f"apart_{name}")

    # Every pair between components: one side lies outside the key's largest component.
    main = apart.groupBy("key", "c").count().groupBy("key").agg(F.max_by("c", F.struct("count", "c")).alias("main"))
    outside = apart.join(main, "key").filter("c != main").select("key", "main", *[F.col(x).alias(f"{x}_a") for x in ("id", "c", "bits", "keys")])
    meet = (
        (F.col("key") == F.col("key_b"))
        & (F.col("c_a") != F.col("c"))
        & ((F.col("c") == F.col("main")) | (F.col("id_a") < F.col("id")))
        & (estimated_similarity(F.col("bits_a"), F.col("bits")) >= enough)
        & (F.col("key") == F.array_intersect("keys_a", "keys")[0])  # each pair once, at its first common key
    )
    pairs = outside.join(apart.withColumnRenamed("key", "key_b"), meet).select(F.col("id_a").alias("a"), F.col("id").alias("b")).distinct()
    links = work.materialize(links.unionByName(_confirmed(pairs, sets, similarity.percent)), "links")

    merged = connected_components(links, work)
    groups = owners.join(merged, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return (
        signed.select("id", "n_shingles", "set_id")
        .join(groups, "set_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(
            F.col("id").alias(doc_id),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keeps one document of each group, the one with the smallest id, with all its columns.

    Rows that repeat both id and text are kept once; rows with a null id all stay.
    """
    groups = near_duplicate_groups(documents, similarity, doc_id, text)
    facts = groups.filter(F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    kept = documents.join(facts.filter("not kept or n > 1").select(doc_id), doc_id, "left_anti")
    repeated = documents.join(facts.filter("kept and n > 1").select(doc_id), doc_id, "left_semi")
    return kept.unionByName(repeated.dropDuplicates([doc_id, text])).select(*documents.columns)
