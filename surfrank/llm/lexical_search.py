"""Finds the documents that match each of many queries best, word by word, for all queries in one pass.

Queries share words, and often the same groups of words. Summing a shared group once for every
query would repeat the same additions, so the groups are found first: a graph of sums, in which each
node adds two others. Every document then fills each node once, and the queries read their scores
off the nodes.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surfrank.llm.terms import DIGITS, LETTERS, term_lists, term_table
from surfrank.session import Workspace

WORD_BYTES = term_table(LETTERS + DIGITS)
# Queries are answered in groups with about so many terms each, which bounds what a task holds.
TERMS_PER_GROUP = 20_000
DOCUMENTS_PER_BLOCK = 256


class SumGraph(NamedTuple):
    """Sums to make for each document.

    The first nodes are (term, repeats) pairs. Each level adds nodes ``left`` and ``right`` into new
    ones; all nodes of a level depend on earlier levels only. Query i is the sum of the nodes
    ``parts[starts[i]:starts[i + 1]]``.
    """

    leaves: list[tuple[int, int]]
    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    starts: np.ndarray


def share_sums(queries: list[dict[int, int]]) -> SumGraph:
    """Builds the graph for queries given as term numbers with repeats.

    Again and again, the two nodes that stand together in the most queries become a new one, as
    long as two queries share them.
    """
    leaves = sorted({leaf for query in queries for leaf in query.items()})
    users = [0] * len(leaves)  # the queries that still add this node, one bit each
    place = {leaf: i for i, leaf in enumerate(leaves)}
    for i, query in enumerate(queries):
        for leaf in query.items():
            users[place[leaf]] |= 1 << i
    shared = [i for i, bits in enumerate(users) if bits.bit_count() > 1]
    heap = [(-n, a, b) for k, a in enumerate(shared) for b in shared[:k] if (n := (users[a] & users[b]).bit_count()) > 1]
    heapq.heapify(heap)
    depth = [0] * len(leaves)
    made: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    while heap:
        n, a, b = heapq.heappop(heap)
        both = users[a] & users[b]
        if both.bit_count() != -n:  # a node lost queries since; look at the pair again later
            if both.bit_count() > 1:
                heapq.heappush(heap, (-both.bit_count(), a, b))
            continue
        new = len(users)
        users[a] &= ~both
        users[b] &= ~both
        users.append(both)
        depth.append(max(depth[a], depth[b]) + 1)
        made[depth[new]].append((new, a, b))
        for other in shared:
            if (n := (users[other] & both).bit_count()) > 1:
                heapq.heappush(heap, (-n, new, other))
        shared = [i for i in [*shared, new] if users[i].bit_count() > 1]

    # Nodes are numbered anew, level by level.
    number = {i: i for i in range(len(leaves))}
    levels = []
    for level in sorted(made):
        levels.append(tuple(np.array([number[node[side]] for node in made[level]]) for side in (1, 2)))
        for new, _, _ in made[level]:
            number[new] = len(number)
    parts: list[list[int]] = [[] for _ in queries]
    for node, bits in enumerate(users):
        while bits:
            lowest = bits & -bits
            parts[lowest.bit_length() - 1].append(number[node])
            bits ^= lowest
    starts = np.cumsum([0, *map(len, parts)])
    return SumGraph(leaves, levels, np.array([p for query in parts for p in query], int), starts)


def add_up(graph: SumGraph, term_scores: np.ndarray) -> np.ndarray:
    """Scores of all queries (rows) for a block of documents, from their scores for each term."""
    terms, repeats = np.array(graph.leaves, int).T
    nodes = [term_scores[terms] * repeats[:, None]]
    for left, right in graph.levels:
        known = np.concatenate(nodes) if len(nodes) > 1 else nodes[0]
        nodes = [known, known[left] + known[right]]
    known = np.concatenate(nodes)
    return np.add.reduceat(known[graph.parts], graph.starts[:-1], axis=0)


def _read_terms(vocabulary: dict[bytes, int]):
    """Length of every document and how often it holds each word of ``vocabulary``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch["text"].cast(pa.binary()):
                n, found = 0, Counter()
                for words in term_lists(text.as_py(), WORD_BYTES):
                    n += len(words)
                    found.update(filter(vocabulary.__contains__, words))
                lengths.append(n)
                terms.append([vocabulary[word] for word in found])
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "counts"],
            )

    return read


def _best_documents(graph: SumGraph, weights: np.ndarray, n_docs: int, n_terms: int, limit: int):
    """Scores blocks of documents and keeps the best of each query in this task."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"query": [], "doc_id": [], "score": []})
        least = np.ones(len(graph.starts) - 1, np.int64)  # what a document must score to matter
        for batch in batches:
            fresh = []
            for start in range(0, len(batch), DOCUMENTS_PER_BLOCK):
                block = batch.iloc[start : start + DOCUMENTS_PER_BLOCK]
                sizes = block["terms"].map(len).to_numpy()
                column = np.repeat(np.arange(len(block)), sizes)
                term, tf = np.concatenate(block["terms"].to_list()), np.concatenate(block["counts"].to_list())
                norm = 75 + 25 * block["n"].to_numpy() * n_docs // n_terms
                scores = np.zeros((len(weights), len(block)), np.int64)
                scores[term, column] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[column]))
                totals = add_up(graph, scores)
                query, at = np.nonzero(totals >= least[:, None])
                fresh.append(pd.DataFrame({"query": query, "doc_id": block["doc_id"].to_numpy()[at], "score": totals[query, at]}))
            kept = pd.concat([kept, *fresh] if len(kept) else fresh).sort_values(["score", "doc_id"], ascending=[False, True])
            kept = kept.groupby("query", sort=False).head(limit)
            full = kept.groupby("query")["score"].agg(["size", "min"])
            full = full[full["size"] == limit]
            least[full.index.to_numpy(int)] = full["min"]
        yield kept

    return best


def search(documents: DataFrame, queries: DataFrame, limit: int = 20, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Returns (item_id, rank, doc_id, score): the ``limit`` best documents of every query, best first.

    Every document is scored for every query by the words they share; rare words and words that
    fill more of a document count more. Equal scores are ordered by document id, without ids first.
    Documents that score 0 are left out. Rows of ``queries`` with one id form one query: their
    different texts are joined. A null text has no words. All arithmetic is exact but for the
    logarithm in a word's weight.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "search")
    asked = queries.groupBy(F.col(item_id).alias("item")).agg(F.concat_ws(" ", F.sort_array(F.collect_set(text))).alias("text"))
    asked = work.materialize(asked, "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // (6 * TERMS_PER_GROUP)
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    answers = None
    for group in range(groups):
        part = asked.filter(F.pmod(F.hash("item", "text"), F.lit(groups)) == group)
        found = _search_group(work, f"group_{group}", docs, part, limit)
        answers = found if answers is None else answers.unionByName(found)
    return answers.select(F.col("item").alias(item_id), "rank", F.col("doc_id").alias(doc_id), "score")


def _search_group(work: Workspace, name: str, docs: DataFrame, asked: DataFrame, limit: int) -> DataFrame:
    """Answers one group of queries, small enough for the driver and each task to hold."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    items, wanted = [], []
    for row in asked.collect():
        words = Counter(w for found in term_lists(row["text"].encode(), WORD_BYTES) for w in found)
        if words:
            items.append(row["item"])
            wanted.append({vocabulary.setdefault(word, len(vocabulary)): n for word, n in sorted(words.items())})
    id_type = docs.schema["doc_id"].dataType
    item_type = asked.schema["item"].dataType
    read = docs.mapInArrow(_read_terms(vocabulary), f"doc_id {id_type.simpleString()}, n long, terms array<int>, counts array<long>")
    read = work.materialize(read, name)
    n_docs, n_terms = read.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(read.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))]

    numbered = spark.createDataFrame([(i, item) for i, item in enumerate(items)], f"query long, item {item_type.simpleString()}")
    if not items or not n_terms:
        scored = spark.createDataFrame([], f"query long, doc_id {id_type.simpleString()}, score long")
    else:
        best = _best_documents(share_sums(wanted), np.array(weights), n_docs, n_terms, limit)
        scored = read.filter("size(terms) > 0").mapInPandas(best, f"query long, doc_id {id_type.simpleString()}, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = scored.withColumn("rank", place).filter(F.col("rank") <= limit)
    return ranked.join(numbered, "query").select("item", "rank", "doc_id", "score")
