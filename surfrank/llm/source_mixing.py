"""Mixes the documents of weighted sources to a common budget without sorting them.

Every document has a fixed hash. The sizes of each source are summed by the leading bits of
that hash; whole buckets below the budget are taken, and only the bucket on the boundary is
split again by the next bits. What remains is one hash threshold for each source, so taking
documents is a filter. Thresholds are nested: a larger budget takes the same documents and more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surfrank.session import Workspace

BUCKET_BITS, LEVELS = 12, 4


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in order of code points, null last, take ``weights`` in turn and divide ``share``
    of all sizes by them. A target stops at ``most`` times its source's size, and the excess
    is divided again by weight until no target is above. If all stop, the sum falls short.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.element_at(turn, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("most", most * F.col("source_size"))
    # Sources stop in the order of most / weight. The level is what one unit of weight gets in the end.
    full = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    rising = weighted.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    reached = F.max("level").over(everyone)
    return rising.withColumn("target", F.least("most", F.coalesce(reached * F.col("weight"), F.col("most")))).select(
        "source", "source_size", "target"
    )


def sized(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Adds ``size`` (words) and ``hash``, which the mix is drawn by. Equal rows have equal hashes."""
    return documents.withColumns(
        {"source": F.col(source), "size": word_count(F.col(text)), "hash": F.xxhash64(F.lit("mix"), doc_id, text)}
    )


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits)


def _thresholds(documents: DataFrame, budgets: DataFrame, work: Workspace) -> DataFrame:
    """Adds ``threshold`` to ``budgets`` (source, left, ...): hash prefixes below it sum to about ``left``.

    Each level splits one bucket of a source into 4,096. The last one also takes the bucket
    on the boundary if that comes nearer to the budget.
    """
    found = budgets.withColumn("threshold", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        found = work.materialize(found, f"budgets_{level}")  # one row for each source, of known size
        asked = found.select(F.col("source").alias("s"), "left", F.col("threshold").alias("at"))
        inside = F.col("source").eqNullSafe(F.col("s")) & (_prefix(BUCKET_BITS * (level - 1)) == F.col("at") if level > 1 else F.lit(True))
        bucket = _prefix(BUCKET_BITS * level).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))
        sums = documents.join(asked, inside).groupBy("source", "left", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
        sums = sums.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")))
        fits = F.col("upto") - (F.col("size") / 2 if level == LEVELS else F.lit(0)) <= F.col("left")
        step = sums.groupBy(F.col("source").alias("s")).agg(
            F.min(F.when(~fits, F.col("bucket"))).alias("bucket"), F.max(F.when(fits, F.col("upto"))).alias("used"), F.lit(1 << BUCKET_BITS).alias("all")
        )
        found = found.join(step, F.col("source").eqNullSafe(F.col("s")), "left").select(
            *[c for c in found.columns if c not in ("left", "threshold")],
            (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
            (F.shiftleft("threshold", BUCKET_BITS) + F.coalesce("bucket", "all", F.lit(0))).alias("threshold"),
        )
    return work.materialize(found, "thresholds")


def mixing_plan(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """One row for each source of ``sized`` documents: source_size, target, whole copies, threshold.

    All documents are taken ``copies`` times, those below the hash threshold once more.
    """
    work = Workspace(documents.sparkSession, "mixing")
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    budgets = targets.withColumn("copies", copies.cast("int"))
    budgets = budgets.withColumn("left", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)))
    return _thresholds(documents, budgets, work).drop("left")


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` (how often the mix takes it) to ``sized`` documents."""
    plan = plan.select(F.col("source").alias("_s"), "source_size", "target", F.col("copies").alias("_whole"), "threshold")
    more = (_prefix(BUCKET_BITS * LEVELS) < F.col("threshold")).cast("int")
    return (
        documents.join(plan, F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("copies", F.when(F.col("size") > 0, F.col("_whole") + more).otherwise(F.greatest("_whole", F.lit(1))))
        .drop("_s", "_whole", "threshold")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns.

    A null source is a source of its own. Documents without words cost nothing and stay.
    """
    row = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("body"), F.col(source).alias("source"))
    measured = sized(row, "id", "body").drop("body", "id")
    taken = with_copies(measured, mixing_plan(measured.drop("row"), weights, share, most)).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
