"""Language of a text by a convolutional network over its bytes.

Filters of several widths slide over fixed windows of lower-cased UTF-8 bytes. Of each filter only its
strongest answer in a window counts, and a softmax over these answers gives the window's languages. A text of
any length is read whole, window by window; its languages are the mean over its windows.

The network is trained with numpy on the machine that plans the job, from a bounded sample: at most
``WINDOWS_PER_LANGUAGE`` windows of each of the ``MOST_LANGUAGES`` most frequent languages, taken from places
all over the labelled texts. Tasks get the finished filters, some hundred kilobytes. Only the text is an
input of a prediction.

Defined results: a null text, or one without any letter, is ``und`` with score 0; without labelled rows all
texts are; rows without label or letters teach nothing; repeated rows are predicted alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.llm.text_arrays import text_bytes, text_slices
from changelake.llm.toxicity import held_out

UNDETERMINED = "und"
WINDOW_BYTES = 128
WIDTHS = (2, 3, 4, 5)
FILTERS = 8
WINDOWS_PER_LANGUAGE = 2048
MOST_LANGUAGES = 64
PARTS = 16
EPOCHS, BATCH, RATE = 8, 64, 0.01
# So many windows at a time keep what the filters answer within a processor's cache.
BLOCK = 64


@dataclass
class LanguageModel:
    """``filters[width]`` has, for each place in a filter and each byte, what the byte adds to each answer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def answers(self, windows: np.ndarray) -> list[np.ndarray]:
        """What each filter answers at each place; windows are columns of byte numbers."""
        out = []
        for table in self.filters:
            places = len(windows) - len(table) + 1
            found = table[0].take(windows[:places], axis=0)
            for i in range(1, len(table)):
                found += table[i].take(windows[i : places + i], axis=0)
            out.append(found)
        return out

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language in each window."""
        blocks = (windows[:, i : i + BLOCK] for i in range(0, windows.shape[1], BLOCK))
        pooled = [np.concatenate([a.max(axis=0) for a in self.answers(block)], axis=1) for block in blocks]
        return softmax(np.concatenate(pooled) @ self.weights + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def cut_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover each text of a column, as columns of byte numbers, and the row of each.

    The last window of a text ends with it; texts shorter than a window are filled up with zeros.
    """
    data, offsets = text_bytes(pc.utf8_lower(column))
    sizes = np.diff(offsets)
    count = np.maximum(1, -(-sizes // WINDOW_BYTES))
    rows = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(number * WINDOW_BYTES, np.maximum(0, sizes - WINDOW_BYTES)[rows])
    place = np.arange(WINDOW_BYTES)[:, None] + start
    windows = np.append(data, np.uint8(0))[np.minimum(offsets[rows] + place, len(data))]
    return np.where(place < sizes[rows], windows, 0).astype(np.int64), rows


def train(texts: list[str], labels: list[str], seed: int = 1) -> LanguageModel:
    """Learn filters and weights from labelled windows by stochastic gradient descent (Adam)."""
    rng = np.random.default_rng(seed)
    languages, target = np.unique(labels, return_inverse=True)
    windows, rows = cut_windows(pa.array(texts, pa.string()))
    target = target[rows]
    draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    tables = [draw(width, 256, FILTERS) for width in WIDTHS]
    model = LanguageModel(list(languages), tables, draw(len(WIDTHS) * FILTERS, len(languages)), np.zeros(len(languages), np.float32))
    values = [*tables, model.weights, model.bias]
    drift, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step, last = 0, EPOCHS * -(-len(target) // BATCH)
    for _ in range(EPOCHS):
        order = rng.permutation(len(target))
        for at in range(0, len(order), BATCH):
            step += 1
            chosen = order[at : at + BATCH]
            changes = _gradient(model, windows[:, chosen], target[chosen])
            rate = RATE * (1 - step / (last + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for value, change, mean, square in zip(values, changes, drift, spread, strict=True):
                mean += 0.1 * (change - mean)
                square += 0.001 * (change * change - square)
                value -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return model


def _gradient(model: LanguageModel, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    answers = model.answers(windows)
    best = [a.argmax(axis=0) for a in answers]
    pooled = np.concatenate([np.take_along_axis(a, b[None], axis=0)[0] for a, b in zip(answers, best, strict=True)], axis=1)
    error = softmax(pooled @ model.weights + model.bias)
    error[np.arange(len(target)), target] -= 1
    error /= len(target)
    back = error @ model.weights.T
    changes = []
    which, of = np.indices(best[0].shape)
    for i, (table, place) in enumerate(zip(model.filters, best, strict=True)):
        # Only the bytes under a filter's strongest answer take part in it.
        change = np.zeros_like(table)
        for k in range(len(table)):
            np.add.at(change[k], (windows[place + k, which], of), back[:, i * FILTERS : (i + 1) * FILTERS])
        changes.append(change)
    return [*changes, pooled.T @ error, error.sum(axis=0)]


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", seed: int = 1) -> LanguageModel | None:
    """Learn from rows with a text and a language; None if there are none."""
    lettered = F.col("text").rlike(r"\p{L}")
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).where("lang is not null").where(lettered)
    # Windows begin anywhere in a text, by hash, so that a job that runs again learns the same.
    place = lambda salt: F.pmod(F.xxhash64("text", F.lit(salt)), F.greatest(F.length("text") - WINDOW_BYTES // 2, F.lit(1))).cast("int") + 1
    cut = F.array(*(F.substring("text", place(seed + i), F.lit(WINDOW_BYTES)) for i in range(4)))
    windows = rows.select("lang", F.explode(F.array_distinct(cut)).alias("text")).where(lettered)
    languages = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).select("lang")
    # Chosen within parts of a language, so that no task gets all windows of one.
    order = Window.partitionBy("lang", "part").orderBy(F.xxhash64("text"), "text")
    dealt = windows.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "text"), F.lit(PARTS)))
    ranked = dealt.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= WINDOWS_PER_LANGUAGE // PARTS)
    sample = ranked.join(F.broadcast(languages), "lang").orderBy("lang", "part", "rank").select("text", "lang").toArrow()
    return train(sample.column("text").to_pylist(), sample.column("lang").to_pylist(), seed) if len(sample) else None


def predict_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, replacing columns of those names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def guess(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_slices([pa.RecordBatch.from_arrays([column], ["text"])], limit=1 << 20):
            windows, rows = cut_windows(part.column(0))
            chances = shared.value.chances(windows)
            first = np.searchsorted(rows, np.arange(part.num_rows))
            mean = np.add.reduceat(chances, first) / np.diff(np.append(first, len(rows)))[:, None]
            best = mean.argmax(axis=1)
            names += [shared.value.languages[i] for i in best]
            scores.append(mean[np.arange(len(best)), best])
        fields = [pa.array(names, pa.string()), pa.array(np.concatenate([[], *scores]).clip(0, 1), pa.float64())]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])

    lettered = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    guessed = F.arrow_udf(guess, "struct<lang: string, score: double>")(F.coalesce(F.col(f"`{text}`"), F.lit("")))
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    judged = docs.withColumn("lang_pred", F.when(lettered, guessed).otherwise(nothing))
    return judged.withColumns({"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")})


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model of four fifths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    aside = held_out("doc_id", 5, 0)
    found = predict_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~aside)))
    return found.select("doc_id", aside.alias("held_out"), "lang_pred", "score")
