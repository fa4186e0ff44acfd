"""Language identification on made-up languages, by held-out accuracy and odd rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from changelake.llm.language_id import WINDOW_BYTES, cut_windows, fit_languages, predict_languages

# Made-up languages: each strings syllables of its own together.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ção", "nh", "lo", "ka"], "dd": ["да", "не", "го", "по"]}


def made_up_text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(8)
    rows = [(i, lang := rng.choice(sorted(SYLLABLES)), made_up_text(rng, lang, rng.choice([8, 60, 900]))) for i in range(500)]
    docs = spark.createDataFrame([*rows, (900, None, "ka"), (901, "aa", None), (902, "aa", "12 !")], "doc_id int, lang string, text string")
    model = fit_languages(docs.where("doc_id % 2 = 0 or doc_id >= 900"))
    assert model.languages == sorted(SYLLABLES)
    found = predict_languages(docs.withColumn("score", F.lit("clashes")), model)
    held_out = found.where("doc_id % 2 = 1 and doc_id < 900").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in held_out]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found.collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?"), (4, "ё"), (5, "SCHEINUNG VERSCHUNG " * 200_000)], "id int, text string")
    names = {r["id"]: (r["lang_pred"], r["score"] > 0) for r in predict_languages(odd, model).collect()}
    assert names[1] == names[2] == names[3] == ("und", False)
    assert names[4][0] in SYLLABLES and names[5] == ("bb", True)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("some text", None), (None, "aa")], "text string, lang string")
    assert fit_languages(docs) is None
    assert {tuple(r) for r in predict_languages(docs, None).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert predict_languages(docs.limit(0), None).count() == 0


def test_windows_cover_texts():
    texts = ["", "Ab", "x" * WINDOW_BYTES, "y" * (2 * WINDOW_BYTES + 5)]
    windows, rows = cut_windows(pa.array(texts))
    assert rows.tolist() == [0, 1, 2, 3, 3, 3]
    assert bytes(windows[:3, 1].astype(np.uint8)) == b"ab\0" and not windows[:, 0].any()
    assert (windows[:, 2:] > 0).all()
