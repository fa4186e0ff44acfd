"""The model of words after words: whole probabilities, learned contexts, frequent contexts in parts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from changelake.llm import language_model
from changelake.llm.language_model import DISCOUNT, STRENGTH, Parent, Restaurants, score_texts


def test_probabilities_after_a_context_add_up_to_one():
    words = np.array([900, 800, 700, 600], np.uint64)
    parent = Parent(words, np.array([9, 6, 2, 1]), np.array([9, 6, 2, 1]), np.array([0.4, 0.3, 0.2, 0.05, 0.05]), 1 << 20)
    # Contexts 0 and 1 and an unseen one, each followed by every frequent word and by a rarer one.
    context = np.repeat(np.array([0, 1, 12345], np.uint64), 5)
    word = np.tile(np.array([0, 1, 2, 3, 99999], np.uint64), 3)
    learned = np.array([5, 3, 1, 0, 0, 6, 0, 0, 0, 0, 0, 0, 0, 0, 0])
    seated = Restaurants(context, word, learned, parent)
    chance = seated.own[seated.cell] + seated.left[seated.cell] * np.tile(parent.chances, 3)
    assert chance.reshape(3, 5).sum(axis=1) == pytest.approx([1, 1, 1])
    assert chance[10:] == pytest.approx(parent.chances)
    assert (seated.tables <= np.bincount(seated.cell, learned)).all()


def test_seating_agrees_with_one_customer_at_a_time(monkeypatch):
    monkeypatch.setattr(language_model, "SWEEPS", 60)
    parent = Parent(np.array([7, 8], np.uint64), np.array([40, 1]), np.array([40, 1]), np.array([0.6, 0.3, 0.1]), 1 << 20)
    sampled = []
    for salt in range(300):
        # The number of an unseen context seeds the draws.
        context = np.full(2, 1000 + salt, np.uint64)
        seated = Restaurants(context, np.array([0, 1], np.uint64), np.array([30, 10]), parent)
        sampled.append(seated.tables[seated.cell])
    rng = random.Random(5)
    plain = []
    tables = [[30], [10]]
    for _ in range(1000):
        # Each customer leaves and is seated again, given all others.
        for dish, chance in enumerate((0.6, 0.3)):
            for _ in range(sum(tables[dish])):
                sizes = tables[dish]
                sizes[rng.choices(range(len(sizes)), sizes)[0]] -= 1
                sizes[:] = [x for x in sizes if x]
                new = (STRENGTH + DISCOUNT * sum(map(len, tables))) * chance
                at = rng.choices(range(len(sizes) + 1), [*(x - DISCOUNT for x in sizes), new])[0]
                if at == len(sizes):
                    sizes.append(0)
                sizes[at] += 1
        plain.append([len(t) for t in tables])
    assert np.mean(sampled, axis=0) == pytest.approx(np.mean(plain[50:], axis=0), rel=0.1)


@pytest.fixture(scope="module")
def chained(spark):
    """Made-up texts in which a word mostly decides the next one; the vocabulary is small."""
    rng = random.Random(3)
    follows = {w: rng.sample(range(60), 2) for w in range(60)}
    rows = []
    for key in range(300):
        word, text = rng.randrange(60), []
        for _ in range(40):
            text.append(f"w{word}")
            word = rng.choice(follows[word])
        rows.append((key, " ".join(text)))
    return spark.createDataFrame([*rows, (900, None), (901, "never seen words"), (901, "never seen words")], "doc_id int, text string")


def test_frequent_words_are_contexts(chained):
    scores = score_texts(chained, F.col("doc_id") % 5 != 1).where("doc_id % 5 = 1 and doc_id < 300").collect()
    # Two words may follow each, where word frequencies alone leave about sixty.
    assert sum(r["base_score"] for r in scores) / sum(r["n_tokens"] for r in scores) < -1.6
    assert sum(r["score"] for r in scores) / sum(r["n_tokens"] for r in scores) > -0.6


def test_contexts_in_parts_score_alike(chained):
    by_key = lambda df: sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["score"]) for r in df.collect())
    whole, parts = (by_key(score_texts(chained, F.col("doc_id") % 5 != 1, group=g)) for g in (1 << 21, 1000))
    assert [r[:3] for r in whole] == [r[:3] for r in parts] and len(whole) == 303
    assert [r[3] for r in parts] == pytest.approx([r[3] for r in whole], rel=0.1)


def test_without_training_texts_nothing_is_unlikely(chained):
    scored = score_texts(chained, F.lit(False)).collect()
    assert len(scored) == 303 and all(r["score"] == r["base_score"] == r["n_known"] == 0 for r in scored)
