"""Scores texts for toxicity with a subsequence-kernel support vector machine.

Two passages are alike if they share subsequences of four letters, also with one other letter
between any two of them; each skipped letter halves what a subsequence counts. Insults with
inserted or missing letters, new endings or letters set apart stay close to known ones.
Subsequences cross word ends, so an insult may also be a phrase of ordinary words.

A text's label doesn't tell which passage earned it. Training therefore takes from labelled
texts the passages of one to three words that are telling for toxic ones, and against them
passages of clean texts, above all those that a first machine mistakes for insults. It fits a
linear machine on Nyström features over landmark passages and folds its weights back to one
weight for each subsequence, so scoring a text takes time in proportion to its length. A
logistic regression on a text's two most toxic words and its most toxic phrase, fitted on texts
kept apart from the machine's, turns them into a score between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = 64  # 0 is white space, 1 to 26 letters, 27 other digits, 28 to 63 letters beyond ASCII
STEPS = list(product((1, 2), repeat=3))
SLOTS = 1 << 20  # subsequences are hashed to so many weights
DECAY = 0.5
LONGEST = 256  # letters from which on a passage's norm no longer grows
PHRASE = 3  # most words of a passage
# One character for each symbol, which is encoded as that symbol again.
LETTERS = " abcdefghijklmnopqrstuvwxyz9" + "".join(chr(0x4E00 + (i - 0x4E00) % 36) for i in range(36))
DROPPED = 255

_codes = np.full(128, DROPPED, np.uint8)
_codes[[*range(9, 14), 32]] = 0
for _i in range(26):
    _codes[97 + _i] = _codes[65 + _i] = _i + 1
_codes[48:58] = 27
for _digit, _letter in zip("013457", "oieast", strict=True):  # digits in place of letters
    _codes[ord(_digit)] = ord(_letter) - 96


def _norms() -> np.ndarray:
    """Self-similarity by length of a word in which no subsequence repeats."""
    size = np.arange(LONGEST + 1) + 1
    total = sum(np.maximum(size - sum(steps), 0) * DECAY ** (2 * (sum(steps) - 3)) for steps in STEPS)
    return np.sqrt(np.maximum(total, 1.0))


NORMS = _norms()


def encode(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array of symbols, the start of each word in it, and each word's text.

    A word begins with its white space; the next word's stands for its end. Punctuation is dropped, and letters that stand
    alone side by side are read as one word.
    """
    lowered = [f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass") for text in texts]
    points = np.frombuffer(b"".join(lowered), np.uint32)
    symbols = np.where(points < 128, _codes[points & 127], 28 + points % 36).astype(np.uint8)
    text_of = np.repeat(np.arange(len(texts), dtype=np.int32), [len(x) // 4 for x in lowered])
    keep = symbols != DROPPED
    symbols, text_of = symbols[keep], text_of[keep]
    gap = symbols == 0
    keep = np.ones(len(symbols), bool)
    keep[1:] &= ~(gap[1:] & gap[:-1] & (text_of[1:] == text_of[:-1]))
    symbols, text_of = symbols[keep], text_of[keep]
    gap = symbols == 0
    if len(gap) > 4:
        between = gap[2:-2] & gap[:-4] & gap[4:] & (text_of[:-4] == text_of[4:])
        keep = np.ones(len(symbols), bool)
        keep[2:-2] = ~between
        symbols, text_of = symbols[keep], text_of[keep]
    starts = np.flatnonzero(symbols == 0)
    return symbols, starts, text_of[starts]


def subsequences(symbols: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
    """For each step pattern: code of the subsequence at every position, whether it stays in its word,
    whether it ends in the next word at the latest, and its weight."""
    sizes = np.diff(np.append(starts, len(symbols)))
    left = np.repeat(starts + sizes, sizes) - np.arange(starts[0] if len(starts) else 0, len(symbols))
    left_next = left + np.repeat(np.append(sizes[1:], 0), sizes)
    padded = np.append(symbols, np.zeros(6, np.uint8)).astype(np.uint32)
    n = len(symbols)
    for a, b, c in STEPS:
        code = padded[:n]
        for at in (a, a + b, a + b + c):
            code = code * np.uint32(SYMBOLS) + padded[at : at + n]
        span = a + b + c
        yield (code * np.uint32(2654435769)) >> np.uint32(12), left >= span, left_next >= span, DECAY ** (span - 3)


def passage_scores(symbols: np.ndarray, starts: np.ndarray, owner: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The machine's output for every word, for the most toxic phrase that begins there, and that phrase's number of words."""
    inner, across = np.zeros(len(symbols), np.float32), np.zeros(len(symbols), np.float32)
    for code, inside, near, weight in subsequences(symbols, starts):
        part = weights[code] * np.float32(weight)
        inner += part * inside
        across += part * near
    inner, across = np.add.reduceat(inner, starts), np.add.reduceat(across, starts)
    sizes = np.diff(np.append(starts, len(symbols)))
    closing = np.append(owner[1:] != owner[:-1], True)  # the blank behind a text's last word
    phrases, words = np.full(len(starts), -2, np.float32), np.ones(len(starts), np.int8)
    total, size = across.copy(), sizes.copy()
    for more in range(1, min(PHRASE, len(starts))):
        n = len(starts) - more
        value = (total[:n] + inner[more:]) / NORMS[np.minimum(size[:n] + sizes[more:], LONGEST)]
        better = (owner[more:] == owner[:n]) & ~closing[more:] & (value > phrases[:n])
        phrases[:n][better] = value[better]
        words[:n][better] = more + 1
        total[:n] += across[more:]
        size[:n] += sizes[more:]
    return inner / NORMS[np.minimum(sizes, LONGEST)], phrases, words


def _features(passages: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel coordinates of passages: passage, subsequence code, weight; the kernel norm of each is about 1."""
    symbols, starts, owner = encode(passages)
    sizes = np.diff(np.append(starts, len(symbols)))
    closing = np.append(owner[1:] != owner[:-1], True)
    last = np.repeat(closing | np.append(closing[1:], True), sizes)
    passage = np.repeat(owner, sizes)
    norm = NORMS[np.minimum(np.bincount(owner, sizes * ~closing).astype(int), LONGEST)][passage]
    parts = []
    for code, inside, near, weight in subsequences(symbols, starts):
        ok = np.where(last, inside, near)
        parts.append((passage[ok], code[ok], weight / norm[ok]))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float) -> np.ndarray:
    """Primal support vector machine by Newton steps; ``y`` is -1 or 1, ``cost`` weighs each row."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        xa = x[active] * cost[active, None]
        new = np.linalg.solve(x[active].T @ xa + ridge * np.eye(len(w)), xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps; the last column of ``x`` is the constant."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _machine(good: pd.DataFrame, bad: list[str], limits: Training) -> np.ndarray:
    """Trains on telling passages (with their number of toxic texts) against others; one weight for each subsequence."""
    names = [*good["passage"], *bad]
    y = np.repeat([1.0, -1.0], [len(good), len(bad)])
    seen = np.sqrt(good["toxic"].to_numpy())
    cost = np.append(seen / seen.sum() * len(bad) / 2, np.ones(len(bad)))
    half = limits.landmarks // 2
    others = len(good) + np.linspace(0, len(bad) - 1, min(len(bad), half)).astype(int)
    picked = np.append(np.arange(min(len(good), half)), others)

    owner, code, weight = _features(names)
    used = np.unique(code[np.isin(owner, picked)])  # subsequences of no landmark add nothing
    at = np.minimum(np.searchsorted(used, code), len(used) - 1)
    known = used[at] == code
    owner, code, weight = owner[known], at[known], weight[known].astype(np.float32)
    order = np.argsort(owner, kind="stable")
    edges = np.searchsorted(owner[order], np.arange(len(names) + 1))
    own = [order[edges[i] : edges[i + 1]] for i in range(len(names))]
    marks = np.zeros((len(used), len(picked)), np.float32)
    for column, word in enumerate(picked):
        np.add.at(marks[:, column], code[own[word]], weight[own[word]])
    kernel = np.array([weight[at] @ marks[code[at]] for at in own])
    values, vectors = np.linalg.eigh(kernel[picked].astype(float))
    root = (vectors / np.sqrt(np.maximum(values, 1e-2))).astype(np.float32)  # Nyström map: kernel values to coordinates
    plane = _squared_hinge(kernel @ root, y, cost, limits.ridge)
    weights = np.zeros(SLOTS, np.float32)
    weights[used] = marks @ (root @ plane)
    return weights


class ToxicityModel(NamedTuple):
    """One weight for each subsequence, and the regression on a text's highest scores."""

    weights: np.ndarray
    line: np.ndarray

    def top_scores(self, texts: list[str | None]) -> tuple[np.ndarray, list[str]]:
        """For each text its two highest word scores, its highest phrase score and 1; and that phrase."""
        out = np.full((len(texts), 4), -2.0)
        out[:, 3] = 1
        found = [""] * len(texts)
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size < 1 << 20):
                size += len(texts[end] or "")
                end += 1
            symbols, starts, owner = encode(texts[start:end])
            scores, phrases, words = passage_scores(symbols, starts, owner, self.weights)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            counts = np.diff(np.append(first, len(scores)))
            for column, values in enumerate((scores, scores, phrases)):
                top = np.maximum.reduceat(values, first)
                out[start + owner[first], column] = np.clip(top, -2, 3)
                at = np.flatnonzero(values == np.repeat(top, counts))
                at = at[np.append(True, owner[at][1:] != owner[at][:-1])]
                values[at] = -2
            for i in at:
                found[start + owner[i]] = "".join(LETTERS[x] for x in symbols[starts[i] : starts[i + words[i]]]) if words[i] > 1 else ""
            start = end
        return out, found

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.top_scores(texts)[0] @ self.line, -30, 30)))


class Training(NamedTuple):
    """Bounds of what is gathered for training, whatever the number of labelled rows."""

    toxic_texts: int = 6_000
    clean_texts: int = 14_000
    toxic_words: int = 1_500
    toxic_phrases: int = 500
    candidate_phrases: int = 20_000  # of those found in most toxic texts
    clean_words: int = 8_000
    clean_phrases: int = 2_000
    landmarks: int = 400
    ridge: float = 0.05


def _sample(labels: DataFrame, doc_id: str, label: str, limits: Training) -> DataFrame:
    """A fixed draw of labelled ids by hash, bounded for each class; ``fit`` marks two thirds."""
    known = labels.filter(F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.max(label).alias("label")).filter("label in (0, 1)")
    known = known.withColumn("_order", F.xxhash64(doc_id))
    parts = [
        known.filter(F.col("label") == value).orderBy("_order", doc_id).limit(most)
        for value, most in ((1, limits.toxic_texts), (0, limits.clean_texts))
    ]
    return parts[0].unionByName(parts[1]).withColumn("fit", F.pmod("_order", F.lit(3)) > 0).drop("_order")


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", limits: Training = Training()
) -> ToxicityModel:
    """Trains on the texts of ``documents`` that ``labels`` marks with 0 or 1.

    At most ``toxic_texts`` and ``clean_texts`` labelled texts are drawn. If one class has no
    text with words, every text gets the score of the other class.
    """
    # The draw is bounded, so it can go to every task.
    drawn = documents.select(F.col(doc_id), F.col(text).alias("_text")).join(F.broadcast(_sample(labels, doc_id, label, limits)), doc_id)
    drawn = drawn.filter("_text is not null").select("_text", "label", "fit").persist()
    try:
        return _fit(drawn, limits)
    finally:
        drawn.unpersist()


def _phrases(tokens: Column) -> Column:
    """The different phrases of two and more words in a list of words."""
    longer, found = tokens, []
    for skip in range(2, PHRASE + 1):
        following = F.slice(tokens, F.lit(skip), F.greatest(F.size(tokens), F.lit(1)))
        longer = F.zip_with(longer, following, lambda a, b: F.concat(a, F.lit(" "), b))
        found.append(F.array_compact(longer))
    return F.array_distinct(F.concat(*found))


def _telling(counts: DataFrame, toxic: int, clean: int, repeated: int, most: int) -> pd.DataFrame:
    """The passages of ``counts`` (passage, toxic, clean) that are far likelier in toxic texts, the surest first.

    A passage is telling if so many toxic texts by chance are unlikely for any of the ``repeated`` ones that occur twice.
    """
    chance = F.col("toxic") * F.log(F.col("toxic") / (F.col("toxic") + F.col("clean")) * (toxic + clean) / toxic)
    telling = counts.filter((F.col("toxic") >= 2) & (_odds(toxic, clean) > 3) & (chance > np.log(max(repeated, 2))))
    return telling.orderBy(F.desc(chance), "passage").limit(most).select("passage", "toxic").toPandas()


def _odds(toxic: int, clean: int) -> Column:
    """How much likelier a passage is in toxic texts, with half a text added to each side."""
    return F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))


def _telling_phrases(texts: DataFrame, toxic: int, clean: int, limits: Training) -> pd.DataFrame:
    """Telling phrases; those of clean texts are counted only where toxic texts hold them too."""
    phrases = texts.select("label", F.explode(_phrases(F.col("tokens"))).alias("passage")).filter(F.length("passage") <= 60)
    counted = phrases.filter("label = 1").groupBy("passage").agg(F.count("*").cast("double").alias("toxic")).filter("toxic >= 2").persist()
    try:
        wanted = counted.orderBy(F.desc("toxic"), "passage").limit(limits.candidate_phrases)
        # The list of candidates is bounded, so it can go to every task.
        others = phrases.filter("label = 0").join(F.broadcast(wanted.select("passage")), "passage")
        others = others.groupBy("passage").agg(F.count("*").cast("double").alias("clean"))
        both = wanted.join(others, "passage", "left").fillna(0.0, ["clean"])
        return _telling(both, toxic, clean, counted.count(), limits.toxic_phrases)
    finally:
        counted.unpersist()


def _fit(drawn: DataFrame, limits: Training) -> ToxicityModel:
    flat = ToxicityModel(np.zeros(SLOTS, np.float32), np.zeros(4))
    letters = F.btrim(F.regexp_replace(F.lower("_text"), r"[^\p{L}\p{N}\s]", ""))
    # Copies of one text would make all its words telling. Texts that share their smallest hash of a long word are
    # taken for copies, and one of them counts; this also leaves out some texts that only have that word in common.
    texts = drawn.filter("fit").select("label", F.split(letters, r"\s+").alias("tokens"))
    long_words = F.transform(F.filter("tokens", lambda w: F.length(w) >= 8), lambda w: F.xxhash64(w))
    texts = texts.withColumn("copy", F.coalesce(F.array_min(long_words), F.xxhash64("tokens")))
    texts = texts.groupBy("copy", "label").agg(F.min("tokens").alias("tokens")).select("label", "tokens").persist()
    try:
        return _fit_passages(drawn, texts, flat, limits)
    finally:
        texts.unpersist()


def _fit_passages(drawn: DataFrame, texts: DataFrame, flat: ToxicityModel, limits: Training) -> ToxicityModel:
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return flat._replace(line=np.array([0, 0, 0, 10.0 if toxic else -10.0]))
    words = (
        texts.select("label", F.explode(F.array_distinct("tokens")).alias("passage"))
        .filter(F.length("passage").between(3, 40))
        .groupBy("passage")
        .agg(F.sum("label").cast("double").alias("toxic"), F.sum(1 - F.col("label")).cast("double").alias("clean"))
        .persist()
    )
    telling = _telling(words, toxic, clean, words.filter("toxic + clean >= 2").count(), limits.toxic_words)
    phrases = _telling_phrases(texts, toxic, clean, limits)
    known = set(telling["passage"])
    phrases = phrases[[known.isdisjoint(p.split()) for p in phrases["passage"]]]
    common = words.filter("clean > 0").filter(_odds(toxic, clean) <= 3)
    usual = common.orderBy(F.desc("clean"), "passage").limit(limits.clean_words // 4)
    rare = common.orderBy(F.xxhash64("passage"), "passage").limit(limits.clean_words * 3 // 4)
    good = pd.concat([telling, phrases]).sort_values(["toxic", "passage"], ascending=[False, True])
    bad = set(usual.unionByName(rare).toPandas()["passage"])
    if good.empty or not bad:
        return flat._replace(line=np.array([0, 0, 0, np.log(toxic / clean)]))

    model = flat._replace(weights=_machine(good, sorted(bad), limits))

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"passage": batch["passage"], "near": model.top_scores(batch["passage"].tolist())[0][:, 0]})

    def closest_phrase(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, found = model.top_scores(batch["_text"].tolist())
            yield pd.DataFrame({"passage": found, "near": scores[:, 2]})

    # A second round adds the words and phrases of clean texts that the first one takes for insults.
    mistaken = common.select("passage").mapInPandas(close, "passage string, near float").orderBy(F.desc("near"), "passage")
    bad.update(mistaken.limit(limits.clean_words // 2).toPandas()["passage"])
    words.unpersist()
    mistaken = drawn.filter("fit and label = 0").mapInPandas(closest_phrase, "passage string, near float").filter("passage <> ''")
    mistaken = mistaken.groupBy("passage").agg(F.max("near").alias("near")).orderBy(F.desc("near"), "passage")
    bad.update(mistaken.limit(limits.clean_phrases).toPandas()["passage"])
    model = flat._replace(weights=_machine(good, sorted(bad), limits))

    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = model.top_scores(batch["_text"].tolist())[0]
            yield pd.DataFrame({"first": found[:, 0], "second": found[:, 1], "phrase": found[:, 2], "label": batch["label"].astype(float)})

    seen = drawn.filter("not fit").mapInPandas(top, "first double, second double, phrase double, label double").toPandas()
    # The machine's own margins stand for one text of each class, so that a few texts are enough.
    margins = pd.DataFrame({"first": [-1.0, 1.0], "second": -1.0, "phrase": [-1.0, 1.0], "label": [0.0, 1.0]})
    seen = pd.concat([seen, margins]).sort_values(["first", "second", "phrase"])
    x = np.c_[seen["first"], seen["second"], seen["phrase"], np.ones(len(seen))]
    return model._replace(line=_logistic(x, seen["label"].to_numpy()))


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every whole text; null is empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()), dtype="float64")

    return documents.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
