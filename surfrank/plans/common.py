"""Shared inputs of the named jobs: the dump parsed once, and its title graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surfrank.operators import extract
from surfrank.operators import graph as g
from surfrank.session import Workspace
from surfrank.sources.tables import read_dump_lines


def parsed_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_facts`` of the dump written once, so every branch of a job reads the parse.

    Regular-expression parsing of the page text is the costliest step at scale; a job
    that uses titles and links in several branches would otherwise repeat it per branch,
    since each branch prunes different columns and cannot share an exchange.
    """
    ws = Workspace(spark, "parsed")
    return ws.materialize(extract.line_facts(read_dump_lines(spark, data_dir)), "line_facts")


def dump_graph(spark: SparkSession, data_dir: str) -> g.TitleGraph:
    """The title graph of the dump, built from lines parsed once."""
    return g.build_title_graph(None, g.pages_from_facts(parsed_dump(spark, data_dir)))
