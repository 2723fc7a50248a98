"""Java's text form of a double, built from Spark expressions.

Rank files store doubles the way Java prints them: the shortest decimal that reads back
as the same double, plain for 0.001 <= |x| < 10^7 with at least one digit after the
point, otherwise one digit, a point, more digits and ``E`` with the exponent (``9.999E-4``,
``6.0E-5``, ``1.0E7``). The shortest significand is found by formatting with 1 to 17
significant digits and keeping the first that parses back exactly.

The work is split over two projections (``with_java_double_text``): the shortest
scientific form is computed once into a column, and the layout reads that column, which
keeps the generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortest_scientific(x: Column) -> Column:
    """``d.ddde±XX`` of |x| with the fewest significant digits that parse back to |x|."""
    magnitude = F.abs(x)
    candidates = F.array(*[F.format_string(f"%.{p}e", magnitude) for p in range(17)])
    return F.element_at(F.filter(candidates, lambda s: s.cast("double") == magnitude), 1)


def java_layout(x: Column, sci: Column) -> Column:
    """Java's layout of ``x`` from its shortest scientific text ``sci``."""
    magnitude = F.abs(x)
    mantissa = F.substring_index(sci, "e", 1)
    exponent = F.substring_index(sci, "e", -1).cast("int")
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    n_digits = F.length(digits)
    int_part = F.rpad(digits, exponent + 1, F.lit("0"))
    frac_part = F.when(n_digits > exponent + 1, digits.substr(exponent + 2, n_digits)).otherwise(F.lit("0"))
    plain_big = F.concat(int_part, F.lit("."), frac_part)
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain = F.when(exponent >= 0, plain_big).otherwise(plain_small)
    sci_frac = F.when(n_digits > 1, digits.substr(F.lit(2), n_digits)).otherwise(F.lit("0"))
    computerized = F.concat(F.substring(digits, 1, 1), F.lit("."), sci_frac, F.lit("E"), exponent.cast("string"))
    body = F.when((magnitude >= 1e-3) & (magnitude < 1e7), plain).otherwise(computerized)
    signed = F.when(x < 0, F.concat(F.lit("-"), body)).otherwise(body)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(x == 0, F.lit("0.0"))
        .otherwise(signed)
    )


def with_java_double_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add column ``target`` holding Java's text of double column ``source``."""
    tmp = f"_{target}_sci"
    return (
        df.withColumn(tmp, shortest_scientific(F.col(source)))
        .withColumn(target, java_layout(F.col(source), F.col(tmp)))
        .drop(tmp)
    )


def java_double_text(x: Column) -> Column:
    """Single-expression form, for a few values; prefer ``with_java_double_text`` on tables."""
    return java_layout(x, shortest_scientific(x))
