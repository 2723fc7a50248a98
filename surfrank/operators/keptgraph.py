"""A link graph that stays current as pages change, without being built anew.

Every title and every link target gets an id the first time it is seen, and keeps it. Links are kept
also where their target has no page yet, so a page that appears later is linked at once, and one that
goes leaves its links behind. Lines are grouped by owner, the title under which they are replaced:

    names (title, v)              every name seen so far
    pages (owner, v, n)           lines that carry the title v
    links (owner, src, dst, occ)  links in those lines

A change costs the parse and the ids of the changed lines, and one pass over two tables of numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surfrank.session import Workspace

PARTITION_BITS = 33  # where monotonically_increasing_id puts the partition number


@dataclass
class KeptGraph:
    work: Workspace
    version: int
    pages: DataFrame
    links: DataFrame

    @property
    def names(self) -> DataFrame:
        """All names up to this version."""
        found = self.work.spark.read.schema("title string, v long, version int").parquet(f"{self.work.root}/names")
        return found.where(F.col("version") <= self.version).select("title", "v")


def _add_names(work: Workspace, version: int, lines: DataFrame, known: DataFrame | None) -> None:
    """Gives new names ids above all earlier ones."""
    names = lines.select(F.explode(F.concat(F.array("owner", "title"), "targets")).alias("title")).distinct()
    first = 0
    if known is not None:
        names = names.join(known, "title", "left_anti")
        last = known.agg(F.max("v")).first()[0]
        first = 0 if last is None else (last >> PARTITION_BITS) + 1 << PARTITION_BITS
    work.materialize(names.select("title", (F.monotonically_increasing_id() + first).alias("v")), f"names/version={version}")


def _numbered(lines: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pages and links of ``lines`` (owner, title, targets) by id."""
    name = lambda column: names.select(F.col("title").alias(column), F.col("v").alias(f"{column}_id"))
    pages = lines.groupBy("owner", "title").agg(F.count("*").alias("n")).join(name("owner"), "owner").join(name("title"), "title")
    links = lines.select("owner", "title", F.explode("targets").alias("target")).groupBy("owner", "title", "target").agg(F.count("*").alias("occ"))
    links = links.join(name("target"), "target").join(name("title"), "title").join(name("owner"), "owner")
    return (
        pages.select(F.col("owner_id").alias("owner"), F.col("title_id").alias("v"), "n"),
        links.select(F.col("owner_id").alias("owner"), F.col("title_id").alias("src"), F.col("target_id").alias("dst"), "occ"),
    )


def keep_graph(work: Workspace, lines: DataFrame) -> KeptGraph:
    """The first version, from ``lines`` (owner, title, targets)."""
    lines = work.materialize(lines.select("owner", "title", "targets"), "lines_0")
    _add_names(work, 0, lines, None)
    graph = KeptGraph(work, 0, lines, lines)
    pages, links = _numbered(lines, graph.names)
    return KeptGraph(work, 0, work.materialize(pages, "pages_0"), work.materialize(links, "links_0"))


def change_graph(graph: KeptGraph, changed: DataFrame, lines: DataFrame) -> KeptGraph:
    """The next version: all lines of the ``changed`` owners (owner) give way to ``lines`` (owner, title, targets).

    An owner without new lines is removed. The earlier version stays readable.
    """
    work, version = graph.work, graph.version + 1
    lines = work.materialize(lines.select("owner", "title", "targets"), f"lines_{version}")
    _add_names(work, version, lines, graph.names)
    following = KeptGraph(work, version, graph.pages, graph.links)
    pages, links = _numbered(lines, following.names)
    gone = changed.select(F.col("owner").alias("title")).distinct().join(graph.names, "title").select(F.col("v").alias("owner"))
    gone = work.materialize(gone, f"changed_{version}")
    following.pages = work.materialize(graph.pages.join(gone, "owner", "left_anti").unionByName(pages), f"pages_{version}")
    following.links = work.materialize(graph.links.join(gone, "owner", "left_anti").unionByName(links), f"links_{version}")
    return following


def forget_version(graph: KeptGraph) -> None:
    """Deletes the pages and links of a version that is no longer read; names are shared and stay."""
    for name in ("lines", "pages", "links"):
        graph.work.forget(f"{name}_{graph.version}")


def live_graph(graph: KeptGraph, name: str) -> tuple[DataFrame, DataFrame, int, int]:
    """Vertices (v, out_degree) and edges (src, dst, occ) of this version, with the numbers of lines and vertices."""
    pages = graph.pages.groupBy("v").agg(F.sum("n").alias("n"))
    edges = graph.links.groupBy("src", "dst").agg(F.sum("occ").alias("occ"))
    edges = graph.work.materialize(edges.join(pages.select(F.col("v").alias("dst")), "dst", "left_semi"), f"{name}_edges")
    degrees = edges.groupBy(F.col("src").alias("v")).agg(F.sum("occ").alias("out_degree"))
    vertices = pages.join(degrees, "v", "left").select("v", "n", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"))
    vertices = graph.work.materialize(vertices, f"{name}_vertices")
    n_pages, n_vertices = vertices.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return vertices.drop("n"), edges, n_pages, n_vertices
