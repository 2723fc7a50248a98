"""Lexical search, source audit and language names, against plain Python. All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from surfrank.llm import jobs, language_id
from surfrank.llm.language_id import count_phrases, fit_languages, identify, letters_only, suffix_automaton, with_language
from surfrank.llm.lexical_search import search, share_sums
from surfrank.llm.source_divergence import share_of, source_divergence
from surfrank.llm.terms import DIGITS, LETTERS, PIECE, term_lists, term_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_documents(docs, items, limit=20):
    """Every document scored for every item, one word at a time."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    words = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    words = [(doc_id, counts, sum(counts.values())) for doc_id, counts in words if counts]
    n_docs, n_terms = len(words), sum(n for _, _, n in words)
    holding = Counter(w for _, counts, _ in words for w in counts)
    found = set()
    for item, text in items:
        scores = []
        for doc_id, counts, n in words:
            m = 75 + 25 * n * n_docs // n_terms
            score = 0
            for word in split(text):
                if tf := counts.get(word):
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[word] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)}
    return found


def audit(docs, min_docs, top):
    """Every kept term compared in every group, one at a time."""
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        holding[lang or ""].update(set(words))
    found = set()
    for lang in holding:
        kept = [w for w, n in holding[lang].items() if n >= min_docs]
        sources = [s for l, s in counts if l == lang]
        use = {s: counts[lang, s] for s in sources}
        use[None] = sum((counts[lang, s] for s in sources), Counter())
        total = {s: sum(c[w] for w in kept) for s, c in use.items()}
        p = {s: {w: 1 + 10**9 * (use[s][w] + 5) // (total[s] + 5 * len(kept)) for w in kept} for s in use}
        for s in sources:
            pairs = [(-sum(abs(p[s][w] - p[o][w]) for w in kept), o.encode()) for o in sources if o != s]
            terms = [(p[None][w] - p[s][w], w.encode()) for w in kept if use[s][w] and p[s][w] > p[None][w]]
            found |= {(lang, s, "pair", o.decode(), -v, r) for r, (v, o) in enumerate(sorted(pairs), 1)}
            found |= {(lang, s, "term", w.decode(), -v, r) for r, (v, w) in enumerate(sorted(terms)[:top], 1)}
    return found


def test_terms_keep_every_letter_beyond_ascii_and_long_texts():
    table = term_table(LETTERS + DIGITS)
    text = "Éa-B2 \x00\x7fß\n" + "x" * (2 * PIECE) + " ende." + " ab" * PIECE
    words = [w.decode() for found in term_lists(text.encode(), table) for w in found]
    assert words == ["Éa", "b2", "ß", "x" * (2 * PIECE), "ende", *["ab"] * PIECE]
    assert [list(term_lists(data, table)) for data in (None, b"")] == [[], []]
    assert sum(len(found) for found in term_lists(b"." * (3 * PIECE), table)) == 0


def test_shared_sums_give_each_query_its_own_words():
    queries = [{1: 1, 2: 1, 3: 1, 9: 2}, {1: 1, 2: 1, 3: 1}, {2: 1, 3: 1, 9: 1}, {7: 1}, {1: 1, 2: 1, 3: 1, 7: 1}]
    graph = share_sums(queries)
    nodes = [Counter({term: repeats}) for term, repeats in graph.leaves]
    for left, right in graph.levels:
        nodes += [nodes[a] + nodes[b] for a, b in zip(left, right, strict=True)]
    sums = [sum((nodes[p] for p in graph.parts[a:b]), Counter()) for a, b in zip(graph.starts, graph.starts[1:], strict=False)]
    assert sums == [Counter(q) for q in queries]
    assert len(graph.parts) + sum(len(left) for left, _ in graph.levels) < sum(map(len, queries))


def test_search_equals_scoring_every_document(spark):
    docs = [(i, " ".join("abcdefghij"[(i * k) % 10] for k in range(1, i % 13 + 2))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "A a Ä. b2"), (303, "e " * 5000), (304, docs[7][1]), (305, docs[7][1])]
    items = [(1, "A b. C c"), (2, None), (3, "ä b2"), (4, "a b c d e f g"), (5, "c b a"), (None, "never"), (6, "?!")]
    documents = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, score long").repartition(5)
    queries = spark.createDataFrame(items + [(1, "A b. C c")], "item_id long, text string")
    found = search(documents, queries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == best_documents(docs, items)
    assert search(documents.limit(0), queries).count() == search(documents, queries.limit(0)).count() == 0


def test_source_audit_equals_comparing_every_term(spark):
    docs = [(" ".join("bcdéfghij"[(i * k) % 9] for k in range(1, i % 17 + 2)), "xy"[i % 2], f"s{i % 5}") for i in range(200)]
    docs += [("b B b", "x", None), (None, "x", "empty"), ("word", None, "s1"), ("", "z", "s1"), ("é " * 4000, "y", "s1"), docs[0], docs[0]]
    documents = spark.createDataFrame(docs, "text string, lang string, source string").withColumn("value", F.lit(1)).repartition(5)
    for top in (3, 50):
        rows = source_divergence(documents, min_docs=30, top_terms=top).collect()
        assert len(rows) == len(set(rows))
        assert {tuple(r) for r in rows} == audit(docs, 30, top)
    assert source_divergence(documents.limit(0)).count() == 0


def test_shares_are_exact_for_counts_beyond_64_bits():
    count, total, kept = 7_000_000_000_123, 9_000_000_000_001_234, 54_321
    assert share_of(count, total, kept) == 1 + 10**9 * (count + 5) // (total + 5 * kept)


def test_phrases_are_the_longest_found_in_the_sample():
    sample = "abracadabra arbadacarba"
    root = suffix_automaton(sample)
    for text in ("abra", "abrabra", "cadacad", "bbbb", "raaar", "dabra arb"):
        phrases, rest = 0, text
        while rest:
            n = max(n for n in range(1, len(rest) + 1) if rest[:n] in sample)
            phrases, rest = phrases + 1, rest[n:]
        assert count_phrases(text, root) == phrases


def test_a_hopeless_language_is_not_parsed_to_the_end():
    class Counted(str):
        read = 0

        def __iter__(self):
            for char in str(self):
                Counted.read += 1
                yield char

    root = suffix_automaton(" the cat sat on the mat ")
    assert count_phrases(Counted("zx" * 5000), root, most=10) > 10
    assert Counted.read < 20

    samples = {"a": " the cat sat on the mat and the dog ", "b": " der hund und die katze auf der matte "}
    models = [(lang, math.log2(len(text) + 1), suffix_automaton(text)) for lang, text in samples.items()]
    for text in ("the cat", "der hund sat", "Die Katze and the dog " * 50, "the mat " * 300 + "auf der matte " * 400, "é", "A-b_C\x1f9d"):
        full = {lang: size * count_phrases(letters_only(text), root) for lang, size, root in models}
        best = min(full, key=lambda lang: (full[lang], lang))
        assert identify(text, models) == (best, 1 / sum(2.0 ** max(full[best] - b, -1000) for b in full.values()))


def test_texts_parsed_together_fall_into_the_same_phrases(monkeypatch):
    monkeypatch.setattr(language_id, "PIECE", 7)
    chance = random.Random(5)
    samples = ["abca bcab cabc", "".join(chance.choices("abcdé ", k=400)), "the cat sat on the mat " * 9, "b"]
    texts = ["abc" * 50, "b", "x", "xx" * 9, "the mat " * 40 + "é😀" + "the cat sat " * 30]
    texts += ["".join(chance.choices("abcdéxж ", k=chance.randrange(1, 90))) for _ in range(200)]
    points = np.array([ord(char) for text in texts for char in text], np.uint32)
    lengths = np.array([len(text) for text in texts])
    for sample in samples:
        root = suffix_automaton(sample)
        found = language_id.count_phrases_together(points, lengths, language_id.automaton_table(sample))
        assert found.tolist() == [count_phrases(text, root) for text in texts]


def test_languages_with_and_without_a_table_are_compared_alike(monkeypatch):
    samples = {"a": " the cat sat on the mat and the dog ", "b": " der hund und die katze auf der matte ", "c": " le chat et le chien "}
    texts = ["The cat", None, "der Hund sat", "12", "le chien " * 40 + "the dog", "", "ж", "Die Katze et le chat"]
    tables = language_id._automata(tuple(samples.items()))
    assert all(isinstance(automaton, language_id.Table) for _, _, automaton in tables)
    plain = [(lang, math.log2(len(text) + 1), suffix_automaton(text)) for lang, text in samples.items()]
    expected = [identify(text, plain) for text in texts]
    assert [lang for lang, _ in expected[:5]] == ["a", "und", "b", "und", "c"]
    monkeypatch.setattr(language_id, "CHARS_TOGETHER", 20)
    for models in (plain, tables, [plain[0], *tables[1:]], [*tables[:2], plain[2]]):
        assert language_id.identify_all(texts, models) == expected
    many_characters = "".join(map(chr, range(0x4E00, 0x9000)))
    assert language_id.automaton_table(many_characters) is None
    assert isinstance(language_id._automata((("zh", many_characters),))[0][2], dict)


def test_languages_of_short_mixed_and_odd_texts(spark):
    texts = {
        "en": "the house and the garden were quiet when they came home with the others from that place",
        "de": "das haus und der garten waren ruhig als sie mit den anderen nach hause kamen und nicht sprachen",
    }
    rows = [(i, f"{t} {i}", lang, "s", 0) for lang, t in texts.items() for i in range(3)]
    rows += [(7, "unknown words", None, "s", 0), (8, None, "en", "s", 0), (9, "12 %", "xx", "s", 0)]
    samples = fit_languages(spark.createDataFrame(rows, DOCS))
    assert set(samples) == {"en", "de"}
    cases = {"The garden, and that house!": "en", "DER GARTEN und das Haus": "de", "": "und", None: "und", "12 $ ...": "und", "the quiet house " * 20000: "en"}
    asked = spark.createDataFrame([(t, 5) for t in cases], "text string, score int")
    for r in with_language(asked, samples).collect():
        assert r["lang_pred"] == cases[r["text"]]
        assert 0 <= r["score"] <= 1 and (r["score"] == 0) == (r["lang_pred"] == "und")
    assert with_language(asked.limit(0), samples).count() == 0
    assert fit_languages(spark.createDataFrame([], DOCS)) == {}
    assert {r["lang_pred"] for r in with_language(asked, {}).collect()} == {"und"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_on_the_given_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{path}/documents.parquet").collect()
    items = spark.read.parquet(f"{path}/benchmark.parquet").collect()
    found = {tuple(r) for r in jobs.benchmark_search(spark, path).collect()}
    assert found == best_documents([(d["doc_id"], d["text"]) for d in docs], [(i["item_id"], i["text"]) for i in items])
    found = {tuple(r) for r in jobs.source_audit(spark, path).collect()}
    assert found == audit([(d["text"], d["lang"], d["source"]) for d in docs], 30, 50)
    named = {r["doc_id"]: r for r in jobs.document_languages(spark, path).collect()}
    assert len(named) == len(docs)
    held_out = [(named[d["doc_id"]]["lang_pred"], d["lang"]) for d in docs if named[d["doc_id"]]["held_out"] and d["lang"] and d["text"]]
    assert len(held_out) > 250
    assert sum(a == b for a, b in held_out) / len(held_out) > 0.98
