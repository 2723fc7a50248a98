"""Keeps documents whose character classes and common words are spread as in their language.

One pass over the texts counts, for each document, the figures of the basic rules, the
characters of each class and the common words of several languages. The sums over all
acceptable documents of a language are its reference. A document is judged by the
Jensen-Shannon distance to the nearest reference. Short texts say little about word
frequencies, so the word histogram counts from a minimum length on only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most frequent words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on are this from at or an not have which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce elle",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o mi",
}
WORDS = sorted({word for words in COMMON_WORDS.values() for word in words.split()})

# Classes of the bytes of UTF-8; a character beyond ASCII counts once, by its first byte.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\v\f\r",
    "punctuation": b".,;:!?'\"()-",
    "symbol": b"#*$%&|<>",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
SPACE, SYMBOLS = list(CLASSES["space"]), list(CLASSES["symbol"])
CLASS_OF = np.zeros((256, len(CLASSES) + 1), np.int64)
CLASS_OF[:0x80, -1] = 1  # any other character
for column, members in enumerate(CLASSES.values()):
    CLASS_OF[list(members)] = np.eye(len(CLASSES) + 1, dtype=np.int64)[column]

FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
HISTOGRAMS = ["class_histogram", "word_histogram"]


class Limits(NamedTuple):
    """Bounds of the verdict. Distances run from 0 (same distribution) to 1 (nothing shared)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.3
    min_words_for_histogram: int = 100


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(found := set(windows)) == len(windows):
        return 0
    del found
    counts = Counter(windows)
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero(np.fromiter(map(counts.__getitem__, windows), np.int64, len(windows)) > 1)
    for shift in range(3):
        covered[starts + shift] = True
    return int(covered.sum())


def text_figures(text: str | None) -> tuple:
    """Figures of the basic rules, characters by class, and counts of the common words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    size = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    counts = Counter(words)
    common = [counts[word] for word in COMMON_BYTES]
    chars = int(size[:0x80].sum() + size[0xC0:].sum() - size[SPACE].sum())
    return (
        len(words),
        chars,
        int(size[SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        (size @ CLASS_OF).tolist(),
        [*common, len(words) - sum(common)],
    )


COMMON_BYTES = [word.encode() for word in WORDS]


def _figures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame(list(map(text_figures, texts)), columns=[*FIGURES, *HISTOGRAMS])


def measure(documents: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Adds FIGURES, HISTOGRAMS and ``base_failed`` to every row, replacing columns of these names.

    A null text is empty.
    """
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    types = [*[f"{name} long" for name in FIGURES], *[f"{name} array<long>" for name in HISTOGRAMS]]
    figures = F.pandas_udf(_figures, ", ".join(types))
    return (
        documents.withColumn("_figures", figures(F.col(text)))
        .select(*[F.col(f"`{c}`") for c in documents.columns if c not in {*FIGURES, *HISTOGRAMS}], "_figures.*")
        .withColumn("base_failed", failed)
    )


def language_references(measured: DataFrame, lang: str = "lang") -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Summed histograms of every language of ``COMMON_WORDS`` over all its acceptable documents.

    The result has one row for each of these languages, whatever the input holds. A language
    without documents has no reference.
    """
    sums = lambda name, n: F.array(*[F.sum(F.col(name)[i]) for i in range(n)]).alias(name)
    classes, words = HISTOGRAMS
    rows = (
        measured.filter(F.col(lang).isin(*COMMON_WORDS) & ~F.col("base_failed"))
        .groupBy(lang)
        .agg(sums(classes, len(CLASSES) + 1), sums(words, len(WORDS) + 1))
        .collect()
    )
    return {r[lang]: (np.array(r[classes], float), np.array(r[words], float)) for r in rows}


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of ``counts`` to ``reference``; 1 for an empty row."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(total, 1)
    q = (reference / max(reference.sum(), 1))[None, :]
    middle = np.maximum((p + q) / 2, 1e-300)
    entropy = lambda x: np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / middle), 0).sum(axis=1)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip((entropy(p) + entropy(q)) / 2, 0, 1)), 1.0)


def judge(measured: DataFrame, references: dict, limits: Limits = Limits()) -> DataFrame:
    """Adds ``language``, ``class_distance``, ``word_distance`` and ``kept`` to measured rows.

    The nearest language is the one with the smallest sum of both distances. Without any
    reference, only the basic rules decide.
    """
    languages = sorted(references)

    @F.pandas_udf("language string, class_distance double, word_distance double")
    def nearest(classes: pd.Series, common: pd.Series) -> pd.DataFrame:
        both = [np.array(c.tolist(), float).reshape(len(c), -1) for c in (classes, common)]
        by_class, by_word = (
            np.array([js_distance(counts, references[name][k]) for name in languages]) for k, counts in enumerate(both)
        )
        best = (by_class + by_word).argmin(axis=0)
        rows = np.arange(len(best))
        return pd.DataFrame(
            {
                "language": np.array(languages, object)[best],
                "class_distance": by_class[best, rows],
                "word_distance": by_word[best, rows],
            }
        )

    if languages:
        found = measured.withColumn("_nearest", nearest(*HISTOGRAMS)).select("*", "_nearest.*").drop("_nearest")
    else:
        found = measured.select("*", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("class_distance"), F.lit(0.0).alias("word_distance"))
    near = (F.col("class_distance") <= limits.max_class_distance) & (
        (F.col("n_words") < limits.min_words_for_histogram) | (F.col("word_distance") <= limits.max_word_distance)
    )
    return found.withColumn("kept", ~F.col("base_failed") & near)
