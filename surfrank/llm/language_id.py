"""Names the language of a text by cross-parsing it with labelled text of each language.

A text is cut from left to right into the longest phrases that occur in a sample of a language.
In its own language it falls into few long phrases, in others into many short ones. A suffix
automaton of the sample finds each phrase in one step per character. Where the language has few
enough characters, the automaton becomes a table, and many texts take each step together. Other
languages are parsed text by text, and given up where they have become so much worse that the
rest of the text can't change the result.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
ASCII_LETTERS = bytes(b if chr(b).isalpha() else 32 for b in range(128)).lower() + bytes(128)
FIRST_CHARS = 60
HOPELESS = 64.0  # bits behind the best; a likelihood of 2 ** -64 of the best one's is lost in a double
TABLE_CELLS = 2**25  # 128 MB at most for a language; enough for 80 different characters in the default sample
CHARS_TOGETHER = 2**20
PIECE = 1024  # characters of a text that are parsed one after the other


class Sample(NamedTuple):
    """Bounds of what is learned from: documents of a language, and characters from the start of each."""

    texts: int = 200
    chars: int = 1000


def letters_only(text: str | None) -> str:
    """Lower-cased words with one blank between and around them; empty without any letter."""
    text = text or ""
    if text.isascii():
        words = text.encode().translate(ASCII_LETTERS).decode().split()
    else:
        words = WORD.findall(text.lower())
    return f" {' '.join(words)} " if words else ""


class Table(NamedTuple):
    """An automaton in one array: ``steps[state + column]`` is the next state.

    Where the phrase ends before the character, it is the complement of the state that the next phrase begins with.
    """

    columns: np.ndarray  # by code point; 0 for characters that the sample lacks
    steps: np.ndarray


def _numbered_states(text: str) -> list[dict]:
    """States of the automaton of all substrings of ``text``, the root first; each maps a character to the next state's number."""
    steps: list[dict] = [{}]
    length, link = [0], [-1]
    last = 0
    for char in text:
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and char not in steps[at]:
            steps[at][char] = new
            at = link[at]
        if at >= 0:
            target = steps[at][char]
            if length[target] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and steps[at].get(char) == target:
                    steps[at][char] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return steps


def suffix_automaton(text: str) -> dict:
    """Root state of the automaton of all substrings of ``text``; a state maps a character to the next state."""
    steps = _numbered_states(text)
    for step in steps:
        for char, target in step.items():
            step[char] = steps[target]
    return steps[0]


def automaton_table(text: str, most_cells: int = TABLE_CELLS) -> Table | None:
    """The automaton of ``text`` as a table, or None if that would have more than ``most_cells``."""
    chars = np.array(sorted(map(ord, set(text))), np.int64)
    width = len(chars) + 1
    if 2 * (len(text) + 1) * width > most_cells:  # an automaton has up to two states a character
        return None
    states = _numbered_states(text)
    columns = np.zeros(sys.maxunicode + 1, np.uint16)
    columns[chars] = np.arange(1, width)
    restart = np.zeros(width, np.int32)
    restart[columns[[ord(char) for char in states[0]]]] = [width * target for target in states[0].values()]
    steps = np.tile(~restart, (len(states), 1))
    row = np.repeat(np.arange(len(states)), [len(state) for state in states])
    column = columns[np.fromiter((ord(char) for state in states for char in state), np.int64, len(row))]
    steps[row, column] = np.fromiter((width * target for state in states for target in state.values()), np.int32, len(row))
    return Table(columns, steps.ravel())


def count_phrases(text: str, root: dict, most: float = math.inf) -> int:
    """Phrases that ``text`` falls into; a character that the sample lacks is a phrase of its own.

    Beyond ``most`` phrases, counting stops.
    """
    phrases, state = 0, root
    for char in text:
        if char in state:
            state = state[char]
            continue
        phrases += 1
        if char in root:
            state = root[char]
        else:
            phrases += 1
            state = root
        if phrases > most:
            break
    return phrases + 1


def count_phrases_together(points: np.ndarray, lengths: np.ndarray, table: Table) -> np.ndarray:
    """``count_phrases`` of many texts, given their code points in a row and their lengths, none of them 0.

    All pieces of the texts are parsed side by side, as if a phrase began with each. Where one was
    under way, the start of the piece is parsed again, until both ways meet.
    """
    columns = table.columns[points]
    starts = np.cumsum(lengths) - lengths
    cuts = np.union1d(starts, np.arange(0, len(points), PIECE))
    sizes = np.diff(cuts, append=len(points))
    longest_first = np.argsort(-sizes)
    at = cuts[longest_first]
    state, phrases = np.zeros(len(cuts), np.int64), np.zeros(len(cuts), np.int64)
    for n in np.searchsorted(-sizes[longest_first], -np.arange(sizes.max())).tolist():
        step = table.steps[state[:n] + columns[at[:n]]]
        ended = step >> 31  # -1 or 0
        phrases[:n] -= ended
        state[:n] = step ^ ended
        at[:n] += 1
    back = np.argsort(longest_first)
    state, phrases = state[back], phrases[back]
    steps = memoryview(table.steps)
    for piece in np.flatnonzero(~np.isin(cuts, starts)).tolist():
        begun, under_way, more = 0, int(state[piece - 1]), 0
        for column in memoryview(columns[cuts[piece] : cuts[piece] + sizes[piece]]):
            if begun == under_way:
                break
            begun, under_way = steps[begun + column], steps[under_way + column]
            if begun < 0:
                begun = ~begun
                more -= 1
            if under_way < 0:
                under_way = ~under_way
                more += 1
        else:
            state[piece] = under_way
        phrases[piece] += more
    unknown = np.add.reduceat(columns == 0, starts, dtype=np.int64)
    return 1 + unknown + np.add.reduceat(phrases, np.searchsorted(cuts, starts))


@lru_cache(maxsize=2)
def _automata(samples: tuple[tuple[str, str], ...]) -> list[tuple[str, float, Table | dict]]:
    """Language, bits that name a place in its sample, and automaton; built once for each worker."""
    return [(lang, math.log2(len(text) + 1), automaton_table(text) or suffix_automaton(text)) for lang, text in samples]


def identify_all(texts: Collection[str | None], models: list[tuple[str, float, Table | dict]]) -> list[tuple[str, float]]:
    """``identify`` of each text; languages with a table parse many texts together."""
    tables = [model for model in models if isinstance(model[2], Table)]
    others = [model for model in models if not isinstance(model[2], Table)]
    found: list[tuple[str, float]] = []
    before = accumulate((len(text or "") for text in texts), initial=0)
    for _, group in groupby(zip(texts, before), key=lambda pair: pair[1] // CHARS_TOGETHER):
        letters = [letters_only(text) for text, _ in group]
        bits = {}
        if any(letters):
            points = np.frombuffer("".join(letters).encode("utf-32-le"), np.uint32)
            lengths = np.array([len(text) for text in letters if text])
            bits = {lang: iter((size * count_phrases_together(points, lengths, table)).tolist()) for lang, size, table in tables}
        for text in letters:
            found.append(_likeliest(text, others, {lang: next(rest) for lang, rest in bits.items()}) if text else (UNKNOWN, 0.0))
    return found


def identify(text: str | None, models: list[tuple[str, float, dict]]) -> tuple[str, float]:
    """Language that needs the fewest bits for its phrases, and its share of the likelihood."""
    return identify_all([text], models)[0]


def _likeliest(letters: str, models: list[tuple[str, float, dict]], bits: dict[str, float]) -> tuple[str, float]:
    """Adds the bits of ``models`` to those known, the language that the first characters point to first, and compares all."""
    start = letters[:FIRST_CHARS]
    least = min(bits.values(), default=math.inf)
    for lang, size, root in sorted(models, key=lambda model: model[1] * count_phrases(start, model[2])):
        bits[lang] = size * count_phrases(letters, root, (least + HOPELESS) / size)
        least = min(least, bits[lang])
    if not bits:
        return UNKNOWN, 0.0
    best = min(bits, key=lambda lang: (bits[lang], lang))
    return best, 1 / sum(2.0 ** max(bits[best] - bits[lang], -1000) for lang in sorted(bits))


def fit_languages(documents: DataFrame, sample: Sample = Sample(), text: str = "text", lang: str = "lang") -> dict[str, str]:
    """Draws the sample of each value of ``lang`` and returns it, ready for ``with_language``.

    Documents are chosen by a hash of their text, so copies count once and every run draws the same ones. Rows without a language or without letters are left out.
    """
    rows = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text rlike '\\\\p{L}'")
    rows = rows.select("lang", F.xxhash64("text").alias("h"), F.substring("text", 1, sample.chars).alias("text"))
    # The smallest hash of each slot, found before any row moves: at most ``texts`` rows of each language.
    slot = F.pmod("h", F.lit(sample.texts))
    drawn = rows.groupBy("lang", slot.alias("slot")).agg(F.min("h").alias("h"))
    drawn = rows.join(F.broadcast(drawn.select("lang", "h")), ["lang", "h"]).groupBy("lang", "h").agg(F.min("text").alias("text"))
    texts: dict[str, list[str]] = {}
    for row in drawn.orderBy("lang", "h").collect():
        texts.setdefault(row["lang"], []).append(letters_only(row["text"]))
    return {lang: "".join(found) for lang, found in texts.items() if any(found)}


def language_of(text: Column, samples: dict[str, str]) -> Column:
    """struct(lang_pred, score) of a text column."""
    ordered = tuple(sorted(samples.items()))

    @F.pandas_udf("lang_pred string, score double")
    def named(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = _automata(ordered)
        for texts in batches:
            yield pd.DataFrame(identify_all(texts, models), columns=["lang_pred", "score"])

    return named(text)


def with_language(documents: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every row, replacing columns of these names.

    Whole texts are parsed. Without any letter, or with null as text, the language is ``und`` and
    the score 0. Between equally good languages, the first by name wins.
    """
    found = language_of(F.col(text), samples)
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score")]
    return documents.select(*others, found.alias("_named")).select(*others, "_named.lang_pred", "_named.score")
