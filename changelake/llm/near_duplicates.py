"""Documents whose sets of five-word runs overlap by at least 0.8 (Jaccard), joined with themselves.

Equal texts are one class and are compared once. MinHash values, banded, put texts into families: two
texts with that overlap fail to meet with a probability below 1 in 100,000. Within a family every pair
is judged by Bayesian pruning: MinHash values are compared a few at a time, and a pair is dropped as
soon as the probability that it reaches the threshold, given the values seen, falls below a tolerance.
The pairs that stay are verified exactly on their runs of words.

Families are compared in blocks, so one of any size is many tasks; links are counted where they are
found, never listed pair by pair.

Defined results: words are ``[^\\x20\\x09-\\x0D]+``, unchanged; a text of one to four words is a single
run; null and empty texts link with nothing, not even each other; ids must be integers, and rows with
a null id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.components import connected_components, links_within, stars
from changelake.llm.key_filter import KeyFilter
from changelake.llm.repeats import packed_texts, stored, unpack
from changelake.llm.text_arrays import RangeHash, Words, mix, text_bytes, text_slices

RUN_WORDS = 5
LEAST_OVERLAP = 0.8
BANDS, BAND_VALUES = 32, 5
STEP_VALUES = 16
TOLERANCE = 1e-6
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of words of each text, and the range of runs of each row."""
    words = Words(*text_bytes(column))
    sizes = np.diff(words.rows)
    count = np.where(sizes > 0, np.maximum(1, sizes - RUN_WORDS + 1), 0)
    bounds = np.append(0, np.cumsum(count))
    row = np.repeat(np.arange(len(sizes)), count)
    first = words.rows[row] + np.arange(len(row)) - bounds[row]
    ranges = RangeHash(words.hashes())
    return mix(ranges.of(first, np.minimum(first + RUN_WORDS, words.rows[row + 1]))), bounds


def minhashes(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values, a row for each text that has runs."""
    begins = bounds[:-1][np.diff(bounds) > 0]
    if not len(begins):
        return np.zeros((0, len(_FACTORS)), np.uint32)
    least = [np.minimum.reduceat(runs * factor, begins) >> np.uint64(32) for factor in _FACTORS]
    return np.stack(least, axis=1).astype(np.uint32)


def least_matches(compared: int, overlap: float = LEAST_OVERLAP, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values out of ``compared`` that leave a pair a chance of reaching ``overlap``.

    With a uniform prior the overlap, given m equal values of n, follows Beta(m + 1, n - m + 1).
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    for matches in range(compared + 1):
        log = matches * np.log(grid) + (compared - matches) * np.log1p(-grid)
        density = np.exp(log - log.max())
        if density[grid >= overlap].sum() >= tolerance * density.sum():
            return matches
    return compared


@dataclass
class TextGroup:
    runs: list[np.ndarray]
    sizes: np.ndarray
    values: np.ndarray

    @classmethod
    def load(cls, packed: list[bytes]) -> "TextGroup":
        runs, values = [], []
        batch = pa.RecordBatch.from_arrays([pa.array([unpack(p) for p in packed], pa.binary())], ["text"])
        for part in text_slices([batch], limit=1 << 18):
            hashes, bounds = word_runs(part.column(0))
            runs += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            values.append(minhashes(hashes, bounds))
        return cls(runs, np.array([len(r) for r in runs]), np.concatenate(values))


def _verified(some: TextGroup, other: TextGroup, i: np.ndarray, j: np.ndarray, overlap: float) -> np.ndarray:
    """Which pairs reach the overlap, from their runs. Pairs that hang together are counted as one product."""
    n = len(some.runs)
    label = np.arange(n + len(other.runs))
    ids, least = stars(i, n + j)
    label[ids] = least
    of = label[i]
    order = np.argsort(of, kind="stable")
    cuts = np.flatnonzero(np.append(True, of[order][1:] != of[order][:-1]))
    good = np.zeros(len(i), bool)
    for pairs in np.split(order, cuts[1:]):
        rows, row = np.unique(i[pairs], return_inverse=True)
        cols, col = np.unique(j[pairs], return_inverse=True)
        if len(pairs) == 1:
            shared = np.intersect1d(some.runs[rows[0]], other.runs[cols[0]], assume_unique=True).size
        else:
            left, right = [some.runs[r] for r in rows], [other.runs[c] for c in cols]
            known = np.intersect1d(np.concatenate(left), np.concatenate(right))
            total = np.zeros((len(rows), len(cols)), np.float32)
            for a in range(0, len(known), 4096):
                total += _presence(left, known[a : a + 4096]) @ _presence(right, known[a : a + 4096]).T
            shared = total[row, col]
        together = some.sizes[i[pairs]] + other.sizes[j[pairs]] - shared
        good[pairs] = shared >= overlap * together - 1e-6
    return good


def _presence(runs: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    out = np.zeros((len(runs), len(known)), np.float32)
    values = np.concatenate(runs)
    row = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hit = known[at] == values
    out[row[hit], at[hit]] = 1
    return out


def overlapping(overlap: float):
    floors = {n: least_matches(n, overlap) for n in range(STEP_VALUES, len(_FACTORS) + 1, STEP_VALUES)}

    def linked(some: TextGroup, other: TextGroup) -> np.ndarray:
        out = np.zeros((len(some.runs), len(other.runs)), bool)
        small, large = np.minimum(some.sizes[:, None], other.sizes), np.maximum(some.sizes[:, None], other.sizes)
        alive = small >= overlap * large - 1e-6
        equal = np.zeros(alive.shape, np.int16)
        rows, cols = np.arange(len(some.runs)), np.arange(len(other.runs))
        for seen, floor in floors.items():
            keep_rows, keep_cols = alive.any(axis=1), alive.any(axis=0)
            rows, cols = rows[keep_rows], cols[keep_cols]
            alive, equal = alive[keep_rows][:, keep_cols], equal[keep_rows][:, keep_cols]
            if not len(rows):
                return out
            for value in range(seen - STEP_VALUES, seen):
                equal += some.values[rows, value][:, None] == other.values[cols, value]
            alive &= equal >= floor
        i, j = np.nonzero(alive)
        if len(i):
            i, j = rows[i], cols[j]
            good = _verified(some, other, i, j, overlap)
            out[i[good], j[good]] = True
        return out

    return linked


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, limit=1 << 18):
        runs, bounds = word_runs(part.column("text"))
        values = minhashes(runs, bounds).astype(np.uint64)
        keys = np.zeros((len(values), BANDS), np.uint64)
        for k in range(BAND_VALUES):
            keys = mix(keys + values[:, k::BAND_VALUES] + np.uint64(1))
        keys += np.arange(BANDS, dtype=np.uint64)
        docs = part.column("doc").to_numpy()[np.diff(bounds) > 0]
        yield pa.RecordBatch.from_pydict({"band": keys.ravel().view(np.int64), "doc": np.repeat(docs, BANDS)})


def link_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", overlap: float = LEAST_OVERLAP
) -> DataFrame:
    """Per row: ``key``, ``class_id`` (smallest key with the same text), ``n_links`` (other rows that it
    overlaps with, copies included), ``group_id`` (smallest key reachable by links) and ``kept``."""
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = rows.where("key is not null").withColumn("doc", F.xxhash64("text"))
    classes = stored(
        rows.withColumn("worded", F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .groupBy("doc", "worded")
        .agg(F.min("key").alias("class_id"), F.count("*").alias("copies")),
        "text-classes",
    )
    bands = stored(rows.select("doc", "text").mapInArrow(_band_keys, "band bigint, doc bigint"), "bands")
    met = bands.groupBy("band").agg(F.min("doc").alias("a"), F.max("doc").alias("z")).where("a != z").select("band", "a")
    families = connected_components(bands.join(met, "band").select("a", F.col("doc").alias("b")))
    # One row stands for all copies of a text, and only texts with a family are moved.
    related = classes.join(families.withColumnRenamed("id", "doc"), "doc").select("doc", "class_id", "copies", "component")
    related = stored(related, "related-texts")
    members = (
        packed_texts(rows, KeyFilter.of(related, F.xxhash64("class_id")), F.xxhash64("key"))
        .join(related, "doc")
        .where("key = class_id")
        .dropDuplicates(["doc"])
        .select(
            F.col("component").alias("cell"),
            F.col("doc").alias("id"),
            F.col("copies").alias("weight"),
            F.col("packed").alias("payload"),
            F.lit(False).alias("guest"),
        )
    )
    counts, links = links_within(members, TextGroup.load, overlapping(overlap))
    found = classes.join(counts.withColumnRenamed("id", "doc"), "doc", "left").join(
        connected_components(links).withColumnRenamed("id", "doc"), "doc", "left"
    )
    found = stored(found.withColumn("component", F.coalesce("component", "doc")), "text-groups")
    first = found.groupBy("component").agg(F.min("class_id").alias("group_id"))
    found = found.join(first, "component")
    # Texts without words are no copies of each other.
    own = lambda name: F.when(F.col("worded"), F.col(name)).otherwise(F.col("key"))
    return (
        rows.select("key", "doc")
        .join(found, "doc")
        .select(
            F.col("key").alias(key),
            own("class_id").alias("class_id"),
            F.when(F.col("worded"), F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).otherwise(0).alias("n_links"),
            own("group_id").alias("group_id"),
            (F.col("key") == own("group_id")).alias("kept"),
        )
    )


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups of all documents."""
    return link_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
