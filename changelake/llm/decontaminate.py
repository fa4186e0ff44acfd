"""Benchmark items that occur in training texts, found even where words were changed.

A Smith-Waterman alignment of words, ignoring case and punctuation, scores the likeness: 1 for a full
copy, less for each word that was changed, added or left out. Where to align is found by seeds: two
neighbouring words of an item that a text holds side by side or with one word between them. However
its edits are spread, a passage that reaches the least similarity keeps a known number of its item's
seeds (see ``seeds_left``). So an item can do without its most frequent seeds, counted over the whole
corpus, and only places that hold enough of the others are aligned; no passage is lost by that.

Items are taken in blocks of bounded size, each compared with all texts, so that what travels to the
tasks does not grow with the benchmark.

Defined results: null and empty texts, and items of fewer than three words, match nothing; repeated
items and repeated texts each get their own matches; items with a null id report a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.text_arrays import BARE_WORDS, HashTable, Words, text_bytes, text_slices

LEAST_WORDS = 3
BLOCK_ITEMS = 10_000
LEAST_SIMILARITY = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
# Cells of one alignment step; bounds memory where a text has very many places to look at.
STEP_CELLS = 1 << 20
_FIRST = np.uint64(0x9E3779B97F4A7C15)

MATCH_TYPE = "array<struct<item_id: bigint, similarity: double, first_word: int, last_word: int>>"
_MATCH_ARROW = pa.list_(
    pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())])
)


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows, and the range of words of each row."""
    words = Words(*text_bytes(column), BARE_WORDS)
    return words.hashes(fold_case=True), words.rows


def seeds_left(sizes: np.ndarray, score: np.ndarray) -> np.ndarray:
    """How many seeds of an item of so many words a passage with at least this alignment score holds.

    Take an alignment with P seeds. Each other step from one matched word to the next either skips words
    of the item (A steps, each costs 1 and a word) or has two more words in the text (B steps, each costs
    2). That matches A + B + P + 1 words, so the score is at most A + 2P + 2, and 2A + B + P + 1 words
    must fit into the item. Hence 3P >= 2 * score - size - 3.
    """
    return -((sizes + 3 - 2 * score) // 3)


@dataclass
class Benchmark:
    """The words of test items, and the seeds that lead to them."""

    ids: list
    words: np.ndarray
    rows: np.ndarray
    least: float

    def __post_init__(self):
        self.sizes = np.diff(self.rows)
        score = np.maximum(1, np.ceil(MATCH * self.sizes * self.least - 1e-9)).astype(np.int64)
        # As many words can a passage have besides those of the item.
        self.slack = np.maximum(0, MATCH * self.sizes - score)
        self.need = seeds_left(self.sizes, score)
        # A passage may hold no pair of a very short item; there each word is a seed.
        single = self.need < 1
        self.need[single] = -(-score[single] // MATCH)
        self.singles = bool((single & (self.sizes >= LEAST_WORDS)).any())
        at = np.arange(len(self.words))
        item = np.searchsorted(self.rows, at, side="right") - 1
        seeds = np.where(single[item], self.words, self.words * _FIRST + np.append(self.words[1:], self.words[:1]))
        whole = (self.sizes[item] >= LEAST_WORDS) & (single[item] | (at + 1 < self.rows[item + 1]))
        self.keep(at[whole], item[whole], seeds[whole])

    def keep(self, at: np.ndarray, item: np.ndarray, seeds: np.ndarray) -> None:
        self.at, self.item, self.seeds = at, item, seeds
        keys, self.key_of = np.unique(seeds, return_inverse=True)
        self.table = HashTable(keys)
        # The seeds of each key, by key.
        self.by_key = np.argsort(self.key_of, kind="stable")
        self.key_bounds = np.searchsorted(self.key_of[self.by_key], np.arange(len(keys) + 1))

    def keep_rare(self, texts_with: np.ndarray) -> None:
        """Drop the most frequent seeds of each item, half as many as every passage holds."""
        order = np.lexsort((-texts_with[self.key_of], self.item))
        item = self.item[order]
        nth = np.arange(len(item)) - np.searchsorted(item, item)
        rare = np.sort(order[nth >= self.need[item] // 2])
        self.need = self.need - self.need // 2
        self.keep(self.at[rare], self.item[rare], self.seeds[rare])

    def hits(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where texts hold a seed: text, word position, key; in the order of texts."""
        found = []
        first = words * _FIRST
        for ahead in (0, 1, 2) if self.singles else (1, 2):
            at, key = self.table.find(first[:-ahead] + words[ahead:] if ahead else words)
            row = np.searchsorted(rows, at, side="right") - 1
            whole = at + ahead < rows[row + 1]
            found.append((row[whole], at[whole], key[whole]))
        row, at, key = (np.concatenate(parts) for parts in zip(*found, strict=True))
        order = np.argsort(at, kind="stable")
        return row[order], at[order], key[order]

    def places(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Places to align, as (text, item, first word, end word); overlapping ones are merged."""
        row, at, key = self.hits(words, rows)
        times = np.diff(self.key_bounds)[key]
        # Whole texts at a time, as frequent seeds can lead to very many items.
        step = np.cumsum(times)[np.searchsorted(row, row, side="right") - 1] // STEP_CELLS
        cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
        parts = [self._dense(rows, row[a:b], at[a:b], key[a:b], times[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return np.concatenate([np.zeros((0, 4), np.int64), *parts])

    def _dense(self, rows: np.ndarray, row: np.ndarray, at: np.ndarray, key: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The places around hits that are followed by enough others of their item."""
        of = np.repeat(np.arange(len(key)), times)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
        seed = self.by_key[self.key_bounds[key[of]] + nth]
        order = np.lexsort((at[of], self.item[seed], row[of]))
        of, seed = of[order], seed[order]
        item, row, at = self.item[seed], row[of], at[of]
        last = np.arange(len(of)) + self.need[item] - 1
        inside = np.minimum(last, len(of) - 1)
        reach = self.sizes[item] + self.slack[item]
        dense = (last == inside) & (row[inside] == row) & (item[inside] == item) & (at[inside] - at < reach)
        item, row, at, seed = item[dense], row[dense], at[dense], seed[dense]
        begin = at - (self.at[seed] - self.rows[item])
        first = np.maximum(begin - self.slack[item], rows[row])
        end = np.minimum(begin + self.sizes[item] + self.slack[item], rows[row + 1])
        order = np.lexsort((first, item, row))
        merged: list[list[int]] = []
        for place in zip(row[order].tolist(), item[order].tolist(), first[order].tolist(), end[order].tolist(), strict=True):
            if merged and merged[-1][:2] == list(place[:2]) and place[2] <= merged[-1][3]:
                merged[-1][3] = max(merged[-1][3], place[3])
            else:
                merged.append(list(place))
        return np.array(merged, np.int64).reshape(-1, 4)


def _padded(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, fill: int) -> np.ndarray:
    spots = np.arange(sizes.max(initial=0))
    inside = spots < sizes[:, None]
    out = np.full(inside.shape, fill, np.uint64)
    out[inside] = values[(starts[:, None] + spots)[inside]]
    return out


def align(items: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``items`` with the same row of ``places``.

    Returns the score and the end of the alignment in the place. Both are padded arrays of word
    hashes whose padding differs from every word and from each other.
    """
    n, width = places.shape
    ramp = np.arange(width, dtype=np.int32) * -GAP
    above = np.zeros((n, width), np.int32)
    best, ends = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for word in items.T:
        corner = np.zeros_like(above)
        corner[:, 1:] = above[:, :-1]
        now = np.maximum(corner + np.where(places == word[:, None], MATCH, MISMATCH), above + GAP)
        np.maximum(now, 0, out=now)
        # A gap in the item carries a score to the right, less GAP for each word.
        above = np.maximum.accumulate(now + ramp, axis=1) - ramp
        at = above.argmax(axis=1)
        top = above[np.arange(n), at]
        better = top > best
        best[better], ends[better] = top[better], at[better] + 1
    return best, ends


def _matches(column: pa.Array, bench: Benchmark, least: float) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in range(len(column))]
    words, rows = _word_hashes(column)
    places = bench.places(words, rows)
    sizes = np.diff(bench.rows)
    # Places of like width share a step, so that padding costs little.
    places = places[np.argsort(places[:, 3] - places[:, 2], kind="stable")]
    found: dict[tuple[int, int], tuple[float, int, int]] = {}
    at = 0
    while at < len(places):
        upto = at + 1
        while upto < len(places) and (upto + 1 - at) * (places[upto, 3] - places[upto, 2]) <= STEP_CELLS:
            upto += 1
        row, item, first, end = places[at:upto].T
        one = _padded(bench.words, bench.rows[item], sizes[item], 0)
        other = _padded(words, first, end - first, 1)
        score, last = align(one, other)
        similarity = score / (MATCH * sizes[item])
        good = np.flatnonzero(similarity >= least)
        if len(good):
            # Aligned backwards from its end, an alignment ends at its first word.
            back_items = _padded(bench.words[::-1], len(bench.words) - bench.rows[item[good] + 1], sizes[item[good]], 0)
            back = _padded(words[::-1], len(words) - (first + last)[good], last[good], 1)
            _, reach = align(back_items, back)
            for k, far in zip(good, reach, strict=True):
                stop = int(first[k] + last[k] - rows[row[k]])
                new = (float(similarity[k]), -(stop - int(far)), -(stop - 1))
                key = (int(row[k]), int(item[k]))
                found[key] = max(found.get(key, new), new)
        at = upto
    for (row, item), (similarity, first, last) in sorted(found.items()):
        out[row].append({"item_id": bench.ids[item], "similarity": similarity, "first_word": -first, "last_word": -last})
    return out


def _benchmarks(items: DataFrame, item_id: str, text: str, least: float) -> Iterator[Benchmark]:
    """The test items in blocks of bounded size."""

    def block(rows: list) -> Benchmark:
        return Benchmark([r[0] for r in rows], *_word_hashes(pa.array([r[1] for r in rows], pa.string())), least)

    rows: list = []
    for row in items.select(F.col(f"`{item_id}`").cast("long"), F.col(f"`{text}`").cast("string")).toLocalIterator():
        rows.append(row)
        if len(rows) == BLOCK_ITEMS:
            yield block(rows)
            rows = []
    yield block(rows)


def _texts_with(docs: DataFrame, bench: Benchmark) -> np.ndarray:
    """How many texts of the corpus hold each seed."""
    shared = docs.sparkSession.sparkContext.broadcast(bench)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = shared.value
        seen = np.zeros(len(bench.table.keys), np.int64)
        for part in text_slices(batches):
            row, _, key = bench.hits(*_word_hashes(part.column(0)))
            seen += np.bincount(np.unique(row * np.int64(len(seen)) + key) % max(1, len(seen)), minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"key": pa.array(at, pa.int64()), "texts": pa.array(seen[at], pa.int64())})

    counted = docs.mapInArrow(count, "key bigint, texts bigint").groupBy("key").agg(F.sum("texts").alias("texts"))
    total = np.zeros(len(bench.table.keys), np.int64)
    for key, texts in counted.collect():
        total[key] = texts
    return total


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    to: str = "contamination",
    least: float = LEAST_SIMILARITY,
) -> DataFrame:
    """Add the test items that each text holds: id, similarity, first and last word of the passage.

    The array is empty for clean texts. A column named ``to`` is replaced.
    """
    spark = docs.sparkSession
    marks = []
    for bench in _benchmarks(items, item_id, item_text, least):
        bench.keep_rare(_texts_with(docs.select(F.col(f"`{text}`").alias("text")), bench))
        shared = spark.sparkContext.broadcast(bench)

        def judge(column: pa.Array, shared=shared) -> pa.Array:
            slices = text_slices([pa.RecordBatch.from_arrays([column], ["text"])])
            return pa.array([row for part in slices for row in _matches(part.column(0), shared.value, least)], _MATCH_ARROW)

        marks.append(_column_function(judge)(F.col(f"`{text}`")))
    return docs.withColumn(to, F.concat(*marks))


def _column_function(judge):
    def call(column: pa.Array) -> pa.Array:
        return judge(column)

    return F.arrow_udf(call, MATCH_TYPE)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with its similarity and place."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return marked.select("doc_id", F.inline("contamination"))
