"""A fixed-size membership filter over 64-bit hashes, used inside column expressions.

The filter is a Bloom filter of 2^20 bits with two probes, or with one where speed matters more. One
aggregation builds it, as at most 16,384 numbers whatever the input holds. A query computes it as a
subquery: as a constant, it would stand with all its numbers in every text that Spark's driver keeps
of a plan. It only saves work: rows it lets through are always joined exactly, so an overfull filter
costs time and never a row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 14


def _probes(h: Column, probes: int) -> list[tuple[Column, Column]]:
    """Word index and bit of each probe, taken from separate bits of the hash."""
    return [
        (
            F.shiftright(h, shift).bitwiseAND(F.lit(WORDS - 1)).cast("int"),
            F.shiftright(h, shift + 14).bitwiseAND(F.lit(63)).cast("int"),
        )
        for shift in (0, 24)[:probes]
    ]


def membership(hashes: DataFrame, column: str, probes: int = 2) -> Column:
    """The filter over ``hashes[column]`` as a value for a column of its own, which ``maybe_in`` then reads.

    Spark allows no subquery inside a lambda, but a lambda may read such a column.
    """
    probe = F.explode(F.array(*[F.struct(w.alias("w"), b.alias("b")) for w, b in _probes(F.col(column), probes)]))
    found = hashes.filter(F.col(column).isNotNull()).select(probe.alias("p")).select("p.w", "p.b")
    # One row for each word, so that a word's place in the sorted list is its index.
    every = hashes.sparkSession.range(0, WORDS, 1, 1).select(F.col("id").cast("int").alias("w"), F.lit(None).cast("int").alias("b"))
    words = found.unionByName(every).groupBy("w").agg(F.coalesce(F.bit_or(F.expr("shiftleft(1L, b)")), F.lit(0).cast("long")).alias("bits"))
    return words.agg(F.sort_array(F.collect_list(F.struct("w", "bits")))["bits"].alias("table")).scalar()


def maybe_in(table: Column, h: Column, probes: int = 2) -> Column:
    """True for every hash that the filter was built from, with as many ``probes``, and for few others."""
    return reduce(and_, [F.getbit(F.element_at(table, w + 1), b) == 1 for w, b in _probes(h, probes)])
