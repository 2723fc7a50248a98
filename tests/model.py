"""A brute-force, single-process model of the dump semantics, used only to check results.

It reads the same Parquet tables with pyarrow and computes titles, links, the graph and
the ranking with plain Python loops, independently of the Spark operators.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

NOT_EOL = "[^\n\r\x85\u2028\u2029]"
TITLE_RE = re.compile(f"<title>({NOT_EOL}+?)</title>")
LINK_RE = re.compile(rf"\[\[({NOT_EOL}+?)(?:[|#]|\]\])")
LINK_FULL_RE = re.compile(rf"\[\[({NOT_EOL}+?)([|#]|\]\])")


def decode(s: str) -> str:
    for a, b in [("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"), ("&quot;", '"'), ("&apos;", "'")]:
        s = s.replace(a, b)
    return s


def capitalize(s: str) -> str:
    return s[0].upper() + s[1:] if s and "a" <= s[0] <= "z" else s


def utf16(s: str) -> bytes:
    return s.encode("utf-16-be")


def load_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


class DumpModel:
    def __init__(self, rows: list[dict]):
        self.copies = Counter((r["shard"], r["byte_offset"]) for r in rows)
        self.lines = {}
        for r in rows:
            self.lines[(r["shard"], r["byte_offset"])] = r["line"]
        self.raw_title = {}
        self.title = {}
        for pos, line in self.lines.items():
            m = TITLE_RE.search(line)
            if m:
                self.raw_title[pos] = m.group(1)
                self.title[pos] = decode(m.group(1))
        self.raw_links = {pos: LINK_RE.findall(self.lines[pos]) for pos in self.title}
        self.links = {pos: [capitalize(decode(t)) for t in ts] for pos, ts in self.raw_links.items()}
        self.vertices = Counter(self.title.values())
        self.edges = Counter()
        for pos, targets in self.links.items():
            for t in targets:
                if t in self.vertices:
                    self.edges[(self.title[pos], t)] += 1
        self.out_degree = Counter()
        self.in_degree = Counter()
        self.linking = defaultdict(set)
        for (s, d), n in self.edges.items():
            self.out_degree[s] += n
            self.in_degree[d] += n
            self.linking[d].add(s)

    @property
    def n_pages(self) -> int:
        return len(self.title)

    def rank(self, damping=0.85, tol=0.001, max_iter=30, n_pages=None):
        verts = sorted(self.vertices)
        n = n_pages if n_pages is not None else self.n_pages
        rank = {v: 1.0 / len(verts) for v in verts}
        trace = []
        for it in range(1, max_iter + 1):
            dmass = sum(rank[v] for v in verts if self.out_degree[v] == 0)
            inbound = defaultdict(float)
            for (s, d), k in self.edges.items():
                inbound[d] += rank[s] / self.out_degree[s] * k
            new = {v: (1.0 - damping) / n + damping * (inbound[v] + dmass / n) for v in verts}
            delta = sum(abs(new[v] - rank[v]) for v in verts)
            rank = new
            trace.append((it, delta, dmass, delta < tol))
            if delta < tol:
                break
        return rank, trace


def positions(ranks: dict[str, float]) -> dict[str, int]:
    order = sorted(ranks, key=lambda t: (-ranks[t], utf16(t)))
    return {t: i + 1 for i, t in enumerate(order)}
