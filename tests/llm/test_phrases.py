"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from changelake.llm.key_filter import KeyFilter
from changelake.llm.phrases import chunk_dictionary, count_phrases, frequent_pairs, mine_phrases, phrase_keys
from changelake.llm.text_arrays import text_keys


def plain_phrases(rows, least, most):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", folded):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for phrase, a in candidates.items():
            inside = lambda long: any(long[i : i + len(phrase)] == phrase for i in range(len(long) - len(phrase) + 1))
            if any(len(p) > len(phrase) and b >= a and inside(p) for p, b in candidates.items()):
                continue
            cuts = ((1000 * a * sizes[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


def made_up_texts():
    """Short words of a small vocabulary, copies, odd spacing, pieces of all kinds and one very long piece."""
    rng = random.Random(5)
    vocabulary = ["Aa", "b", "é", "d\xa0d", "EE", "ß", "g", "h", "i'i", "\x1cj"]
    some = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\r\n"]) for _ in range(n))
    rows = [(rng.choice(["x", "y", None]), some(rng.randrange(120))) for _ in range(60)]
    rows += [("x", "one two three four five six seven")] * 9 + [("y", "one two three four. five six")] * 9
    return [*rows, ("x", " ".join(rng.choice(vocabulary) for _ in range(5000))), ("x", None), (None, ""), ("y", " . "), ("z", "a a a a a a a"), ("", "b b b b b b b b b b b")]


def test_phrases_match_plain_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("clashes")).repartition(5)
    for least, most in ((4, 10_000), (9, 7)):
        found = mine_phrases(docs, least=least, most=most).collect()
        assert {tuple(r) for r in found} == plain_phrases(rows, least, most)
        assert len(found) > 5
    assert mine_phrases(docs.limit(0)).count() == 0


def test_pairs_are_told_apart_before_their_texts_are_counted(spark):
    """Both words of a pair are frequent, but only one of the pairs is."""
    texts = spark.createDataFrame([("x", "a b")] * 5 + [("x", "b a")] * 2, "lang string, text string")
    dictionary = chunk_dictionary(texts)
    pairs = frequent_pairs(dictionary, count_phrases(dictionary, [1], 5), 5)
    key = lambda *words: phrase_keys(text_keys(pa.array(["x"])), [text_keys(pa.array([w])) for w in words])
    assert pairs.holds(key("a", "b")).all() and not pairs.holds(key("b", "a")).any()


def test_filter_holds_every_key(spark):
    keys = np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, 5000)
    rows = spark.createDataFrame([(int(k),) for k in keys[:2500]] + [(None,)], "key long")
    held = KeyFilter.of(rows, "key").holds(keys)
    assert held[:2500].all() and held[2500:].mean() < 0.01
