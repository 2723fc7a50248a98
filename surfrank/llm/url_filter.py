"""Judges addresses by site rules and, where no rule fits, by a small learned model.

The model is a logistic regression on hashed character n-grams of host and path. It is
trained on a small labelled table of addresses and runs as built-in column functions and
Spark ML stages in the JVM.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = 1 << 13


class SiteRule(NamedTuple):
    """A verdict for ``host`` with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """The longest rule (host and path together) that fits, as struct(rule, verdict), or null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _grams(text: Column, mark: str) -> Column:
    """All 3- to 5-grams of ``text``, marked as host or path grams."""

    def grams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    return F.array_distinct(F.concat(*[grams(n) for n in (3, 4, 5)]))


def _features(df: DataFrame, host: str, path: str) -> DataFrame:
    grams = F.concat(_grams(F.concat(F.lit("^"), F.col(host), F.lit("$")), "h"), _grams(F.col(path), "p"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(
        df.withColumn("_grams", grams)
    )


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fits the model on rows of ``url`` and ``label`` (1: block). Rows with a null are left out.

    A freshly fitted model holds its training summary, and with it the session, which cannot be sent
    to tasks. So the model is saved below the checkpoint folder and read back without it.
    """
    rows = labelled.dropna(subset=["url", "label"]).select(
        url_host(F.col("url")).alias("_host"), url_path(F.col("url")).alias("_path"), F.col("label").cast("double").alias("_label")
    )
    learner = LogisticRegression(
        featuresCol="_features", labelCol="_label", regParam=0.02, maxIter=40, standardization=False
    )
    path = f"{checkpoint_root(labelled.sparkSession).rstrip('/')}/url-model-{uuid.uuid4().hex}"
    learner.fit(_features(rows.coalesce(1), "_host", "_path").select("_features", "_label")).save(path)
    return LogisticRegressionModel.load(path)


def judge_urls(
    pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[SiteRule] = (), url: str = "url", threshold: float = 0.65
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` (allow or block) to every row.

    A fitting rule decides; else the model does, blocking from ``threshold`` on. A null
    address or one without ``://`` has an empty host and path, and the model judges those.
    Columns of these names are replaced. ``rules`` is a short list: it becomes one expression.
    """
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    parts = parts.withColumn("_found", rule_for(F.col("host"), F.col("path"), rules))
    raw, probability, guess = "_raw", "_probability", "_guess"
    model = model.copy({model.rawPredictionCol: raw, model.probabilityCol: probability, model.predictionCol: guess})
    scored = model.transform(_features(parts, "host", "path"))
    return (
        scored.withColumn("rule", F.col("_found.rule"))
        .withColumn("block_score", vector_to_array(F.col(probability))[1])
        .withColumn(
            "verdict",
            F.coalesce(F.col("_found.verdict"), F.when(F.col("block_score") >= threshold, "block").otherwise("allow")),
        )
        .drop("_found", "_grams", "_features", raw, probability, guess)
    )
