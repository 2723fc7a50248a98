"""Counts byte-level BPE tokens of texts by rank-synchronous merging.

The pieces of a whole batch are held as one ragged array of symbols. In each round every
piece merges its own pair of lowest rank, all pieces at once; a piece without a known pair
is done, and the symbols it has left are its tokens. Text is first cut at white space, and
the count of each distinct cut is remembered, so only new words are merged. A very long piece
merges alone: its pairs wait by rank, so a round touches the merged places and no others.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"\t-\r \x85\xa0  -     　"
# A word with the single space before it, or a run of white space. Tokens never cross these cuts.
CUT = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The split pattern of byte-level BPE vocabularies of the GPT-2 family.
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
WORD_END = regex.compile(rf"[^{SPACE}](?=[{SPACE}])")
UNKNOWN = np.iinfo(np.int64).max
CACHED_CUTS = 400_000
BLOCK_CHARS = 1 << 20
LONG_PIECE = 4096  # bytes


def _every_second(apart: np.ndarray) -> np.ndarray:
    """Which hits merge: of overlapping ones (the pair "aa" in "aaa") every second, from the left.

    ``apart`` tells for each hit but the first whether it does not overlap the one before.
    """
    place = np.arange(len(apart) + 1)
    return (place - np.maximum.accumulate(np.where(np.append(True, apart), place, 0))) % 2 == 0


class BytePairCounter:
    """The merge table of one vocabulary, and the counting of tokens with it."""

    def __init__(self, vocabulary: dict[str, int], merges: list, specials: list[str]):
        # How these vocabularies write bytes: printable Latin-1 as itself, the rest from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(plain)]
        letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self.byte_ids = np.array([vocabulary[letters[b]] for b in range(256)], np.int64)
        self.base = max(vocabulary.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in pairs], np.int64)
        self.pair_of_rank = keys
        self.merged_of_rank = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = self.merged_of_rank[order]
        self.special = (
            regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        )
        self.cuts: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> BytePairCounter:
        """Reads a ``tokenizers`` JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        if spec["model"].get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError(f"{path} does not hold a plain byte-level BPE tokenizer")
        if spec.get("normalizer") or spec["model"].get("ignore_merges"):
            raise ValueError(f"{path} normalizes text or skips merges, which is not supported")
        added = [t["content"] for t in spec.get("added_tokens", [])]
        return cls(spec["model"]["vocab"], spec["model"]["merges"], added)

    def _left_of_long(self, piece: bytes) -> int:
        """Number of symbols that one long piece has after all merges."""
        size = left = len(piece)
        nothing = -self.base * self.base  # no pair with it is known
        symbols = np.append(self.byte_ids[np.frombuffer(piece, np.uint8)], nothing)
        after, before = np.minimum(np.arange(1, size + 2), size), np.arange(-1, size)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks_due: list[int] = []

        def wait(places: np.ndarray) -> None:
            pair = symbols[places] * self.base + symbols[after[places]]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = self.keys[at] == pair
            places, ranks = places[known], self.ranks[at[known]]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            edges = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
            for start, end in zip(edges, edges[1:]):
                if start < end:
                    rank = int(ranks[start])
                    if rank not in waiting:
                        waiting[rank] = []
                        heapq.heappush(ranks_due, rank)
                    waiting[rank].append(places[start:end])

        wait(np.arange(size))
        while ranks_due:
            rank = heapq.heappop(ranks_due)
            hits = np.unique(np.concatenate(waiting.pop(rank)))
            hits = hits[symbols[hits] * self.base + symbols[after[hits]] == self.pair_of_rank[rank]]
            if not len(hits):
                continue
            hits = hits[_every_second(after[hits[:-1]] != hits[1:])]
            gone = after[hits]
            symbols[hits], symbols[gone] = self.merged_of_rank[rank], nothing
            after[hits] = after[gone]
            before[after[hits]] = hits
            left -= len(hits)
            wait(np.unique(np.append(before[hits], hits)))
        return left

    def symbols_left(self, pieces: list[bytes]) -> np.ndarray:
        """Number of symbols that each piece has after all merges."""
        left = np.fromiter(map(len, pieces), np.int64, len(pieces))
        if len(long := np.flatnonzero(left > LONG_PIECE)):
            short = np.flatnonzero(left <= LONG_PIECE)
            left[long] = [self._left_of_long(pieces[i]) for i in long]
            left[short] = self.symbols_left([pieces[i] for i in short])
            return left
        owner = np.repeat(np.arange(len(pieces)), left)
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        while len(symbols):
            pair = symbols[:-1] * self.base + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], UNKNOWN), UNKNOWN)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            hits = np.flatnonzero((rank == lowest) & (rank != UNKNOWN))
            if not len(hits):
                break
            hits = hits[_every_second(np.diff(hits) != 1)]
            symbols[hits] = self.merged[at[hits]]
            left -= np.bincount(owner[hits], minlength=len(left))
            keep = lowest != UNKNOWN
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return left

    def _learn(self, cuts: list[str]) -> None:
        # A word of letters alone is one piece; the pattern needs to look at the others only.
        pieces = [[cut] if cut.removeprefix(" ").isalpha() else PIECE.findall(cut) for cut in cuts]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens = self.symbols_left([piece.encode() for found in pieces for piece in found])
        totals = np.add.reduceat(tokens, np.cumsum(sizes) - sizes)
        self.cuts.update(zip(cuts, totals.tolist(), strict=True))

    def _blocks(self, text: str) -> Iterator[str]:
        """The text in blocks of bounded length, cut only before white space that follows a word."""
        start = 0
        while len(text) - start > BLOCK_CHARS and (gap := WORD_END.search(text, start + BLOCK_CHARS)):
            yield text[start : gap.end()]
            start = gap.end()
        yield text[start:]

    def count_all(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text. A special token's own string in a text counts as that one token."""
        totals = [0] * len(texts)
        waiting: list[tuple[int, list[str]]] = []
        size = 0

        def flush() -> None:
            if len(self.cuts) > CACHED_CUTS:
                self.cuts.clear()
            if new := list(set().union(*(found for _, found in waiting)).difference(self.cuts)):
                self._learn(new)
            for i, found in waiting:
                totals[i] += sum(map(self.cuts.__getitem__, found))
            waiting.clear()

        for i, text in enumerate(texts):
            parts = [text or ""]
            if self.special and text:
                parts = self.special.split(text)
                totals[i] += len(parts) - 1
            for part in parts:
                for block in self._blocks(part):
                    waiting.append((i, CUT.findall(block)))
                    size += len(block)
                    if size > BLOCK_CHARS:
                        flush()
                        size = 0
        flush()
        return totals


def with_token_counts(df: DataFrame, tokenizer: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    ``tokenizer`` is the path of a byte-level BPE vocabulary on the driver; its merge table
    goes to the tasks with the function. Whole texts are counted, without added special
    tokens. A null text counts as empty: 0 bytes, 0 tokens. Columns of these names are replaced.
    """
    counter = BytePairCounter.from_file(tokenizer)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(counter.count_all(batch.tolist()), dtype="int64")

    return df.withColumns(
        {"n_bytes": F.coalesce(F.octet_length(text).cast("long"), F.lit(0).cast("long")), "n_tokens": tokens(F.col(text))}
    ).withColumn("over_limit", F.col("n_tokens") > limit)
