"""Operators on texts, against brute-force versions, the tokenizers library and held-out labels.

All texts and labels here are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from surfrank.llm import language_divergence as ld
from surfrank.llm import toxicity
from surfrank.llm.components import connected_components
from surfrank.llm.near_duplicates import Similarity, drop_near_duplicates, near_duplicate_groups, shingles
from surfrank.llm.token_counts import BytePairCounter, with_token_counts
from surfrank.session import Workspace

DOCUMENT = "doc_id long, text string, n_tokens string"
LONG = "ab, cd! " * 40_000


def made_words(seed, n, parts="ka lo mi ne su ra ti vo be".split()):
    pick = random.Random(seed)
    return ["".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    pick = random.Random(5)
    letters = [*"aaab  \n\t'sS1,.<|>é漢", "<|endoftext|>", " ", "　", "   ", "\x1c", "'ll"]
    texts = ["", "a" * 5000, " " * 3000 + "x", LONG] + ["".join(pick.choices(letters, k=pick.randint(0, 40))) for _ in range(3000)]
    expected = [len(e.ids) for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert BytePairCounter.from_file(vocabulary).count_all(texts) == expected
    rows = [*enumerate(texts), (-1, None), (0, "")]
    df = with_token_counts(spark.createDataFrame([(i, t, "x") for i, t in rows], DOCUMENT), vocabulary)
    for r in df.collect():
        want = expected[r["doc_id"]] if r["doc_id"] >= 0 else 0
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len((r["text"] or "").encode()), want, want > 512)
    assert with_token_counts(spark.createDataFrame([], DOCUMENT), vocabulary).count() == 0


def brute_groups(documents, words, percent):
    sets = {k: set(shingles(t, words).tolist()) for k, t in documents}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_duplicate_groups_equal_brute_force(spark):
    pick = random.Random(1)
    documents = [(0, None), (1, " \n"), (2, "One"), (3, "one"), (4, "one two"), (5, "ONE  two")]
    for base in range(4):
        text = made_words(base, 120)
        for _ in range(12):
            copy = list(text)
            for _ in range(pick.randint(0, 9)):
                copy[pick.randrange(len(copy))] = "x" + str(pick.random())
            documents.append((len(documents), " ".join(copy)))
    df = spark.createDataFrame([(k, t, "y") for k, t in documents], DOCUMENT)
    expected = brute_groups(documents, 2, 80)
    found = near_duplicate_groups(df, Similarity(2, 80)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {k: len(shingles(t, 2)) for k, t in documents}


def test_dropping_duplicates_with_odd_rows(spark):
    text = " ".join(made_words(7, 60))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (None, text, "c"), (3, None, "d"), (4, "", "e")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCUMENT))
    assert kept.columns == ["doc_id", "text", "n_tokens"]
    assert sorted(r["n_tokens"] for r in kept.collect()) == ["a", "c", "d", "e"]
    assert drop_near_duplicates(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (9, 9), (None, 4)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "chain"))
    expected = {i: 100 for i in range(100, 161)} | {3: 3, 7: 3}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def brute_figures(text):
    space = " \t\n\v\f\r"
    words = "".join(" " if c in space else c for c in text or "").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(space)]
    copies = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), copies, len(covered)


def test_text_figures_equal_brute_force():
    pick = random.Random(3)
    pieces = ["a", "b", "é漢", "#", " ", " ", "\n", "\n", "\t", "\v", "\x1c", " ", "a b c "]
    for text in [None, "", "a a a a"] + ["".join(pick.choices(pieces, k=pick.randint(1, 60))) for _ in range(500)]:
        assert ld.text_figures(text)[:5] == brute_figures(text)


def test_language_divergence_keeps_prose_and_drops_junk(spark):
    def prose(seed, lang):
        pick = random.Random(seed)
        common = ld.COMMON_WORDS[lang].split()[:15]
        return " ".join(pick.choice(common) if pick.random() < 0.5 else word for word in made_words(seed, 200)) + "."

    rows = [(i, prose(i, lang), lang) for i, lang in enumerate(["en", "de", "fr", "es"] * 15)]
    junk = [(100, " ".join(w.upper() + "$$#%" for w in made_words(1, 200)), "en"), (101, "the same " * 100, "en"), (102, None, None)]
    measured = ld.measure(spark.createDataFrame(rows + junk, "doc_id long, text string, lang string"))
    judged = ld.judge(measured, ld.language_references(measured)).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == {i for i, *_ in rows}
    assert {r["doc_id"] for r in judged if r["base_failed"]} == {101, 102}
    assert ld.judge(measured.limit(0), {}).count() == 0


def test_distance_bounds():
    reference = np.array([1.0, 3.0, 0.0])
    counts = np.array([[2.0, 6.0, 0.0], [0.0, 0.0, 5.0], [0.0, 0.0, 0.0]])
    assert np.allclose(ld.js_distance(counts, reference), [0, 1, 1])


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(2)
    insults = ["blorgwit", "snazzfick", "drumplek"]  # invented words stand for insults

    def text(i, toxic):
        words = made_words(i, 60)
        for _ in range(2 * toxic):
            words.insert(pick.randrange(60), pick.choice(insults))
        return " ".join(words)

    rows = [(i, text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    known = spark.createDataFrame(rows[:400], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    unseen = rows[400:]
    right = (model.score([t for _, t, _ in unseen]) >= 0.5) == [bool(k) for *_, k in unseen]
    assert right.mean() > 0.97
    gapped = "ka lo b l o r g w i t mi snazzxfick ra", "ka lo blor-gwit mi dru.mplek", "ka lo mi ne su ra"
    assert (model.score(list(gapped)) >= 0.5).tolist() == [True, True, False]
    odd = toxicity.with_toxicity(spark.createDataFrame([(1, None), (2, ""), (3, LONG)], "doc_id long, text string"), model)
    assert [r["predicted"] for r in odd.orderBy("doc_id").collect()] == [0, 0, 0]


def test_toxicity_of_a_phrase_of_ordinary_words(spark):
    pick = random.Random(8)
    ordinary = [w for w in sorted(set(made_words(3, 300))) if len(w) > 3][:120] + ["waste", "of", "space"]  # the phrase stands for an insult

    def text(toxic):
        words = pick.choices(ordinary, k=50)
        for _ in range(2 * toxic):
            at = pick.randrange(50)
            words[at:at] = ["waste", "of", "space"]
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    known = spark.createDataFrame(rows[:600], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    right = (model.score([t for _, t, _ in rows[600:]]) >= 0.5) == [bool(k) for *_, k in rows[600:]]
    assert right.mean() > 0.95


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.fit_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.with_toxicity(documents, model).filter(F.col("predicted") == 0).count() == 1


def test_tokens_of_very_long_words_equal_the_library(vocabulary):
    from tokenizers import Tokenizer

    letters = random.Random(5)
    texts = ["".join(letters.choices(alphabet, k=size)) for alphabet, size in (("abcdefghijklmnopqrstuvwxyz", 200_000), ("ab", 9_000), ("é漢z", 5_000))]
    texts += ["a" * 50_001, "the" * 3_000 + " end", "=" * 4_097]
    expected = [len(e.ids) for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert BytePairCounter.from_file(vocabulary).count_all(texts) == expected
