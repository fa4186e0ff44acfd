"""Passages that occur more than once in a corpus, found without comparing every position.

A passage of ``window`` units (words or bytes) repeats if the same units also start anywhere else.
Every such passage holds an anchor: the position whose next ``anchor`` units have the smallest hash
among those in the passage. Equal passages hold equal anchors at equal places, so looking only at
anchors, a few hundredths or thousandths of all positions, misses nothing.

Anchors with equal units are a node. The stretch of all passages through one anchor is its edge.
Where a node's edges are all alike, or an edge occurs twice, the whole stretch repeats. What is left
are edges that differ from all others of their node: there passages end, and callers compare the
stretches themselves to find how far each one still repeats.

Rows are told apart by a hash of key and text, so repeated keys and null keys do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.key_filter import KeyFilter
from changelake.llm.text_arrays import PLAIN_WORDS, RangeHash, Words, byte_codes, mix, strong_hashes, text_bytes, text_slices
from changelake.session import work_dir

BATCH_BYTES = "4m"


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage: ``window`` words or bytes, looked up by ``anchor`` of them."""

    window: int
    anchor: int
    of_words: bool

    @property
    def reach(self) -> int:
        """How far before an anchor a passage through it can begin."""
        return self.window - self.anchor

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit code for each unit of a text column, and the range of units of each row."""
        data, offsets = text_bytes(column)
        if not self.of_words:
            return byte_codes(data), offsets
        words = Words(data, offsets, PLAIN_WORDS)
        return words.hashes(), words.rows


def _slide(values: np.ndarray, size: int, reduce: np.ufunc) -> np.ndarray:
    """``reduce`` over each run of ``size`` values, by its start."""
    n = len(values)
    padded = np.zeros(-(-n // size) * size, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    ahead = reduce.accumulate(blocks, axis=1).ravel()
    behind = reduce.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return reduce(behind[: n - size + 1], ahead[size - 1 : n])


def anchors(codes: np.ndarray, rows: np.ndarray, rule: Passages) -> tuple[np.ndarray, ...]:
    """Anchors of many texts: row, position within it, node hash and edge hash."""
    if len(codes) < rule.window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    ranges = RangeHash(codes)
    grams = mix(ranges.windows(rule.anchor)) | np.uint64(1)
    span = rule.reach + 1
    least = _slide(grams, span, np.minimum)
    # A run that crosses the end of a text is no passage and chooses no anchor.
    for begin, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        least[max(begin, end - rule.window + 1) : end] = 0
    chosen = _slide(np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)]), span, np.maximum)
    at = np.flatnonzero(chosen[: len(grams)] == grams)
    row = np.searchsorted(rows, at, side="right") - 1
    first = np.maximum(rows[row], at - rule.reach)
    end = np.minimum(rows[row + 1], at + rule.window)
    edges = mix(strong_hashes(codes, first, end) + mix((at - first).astype(np.uint64)) + (end - at).astype(np.uint64))
    return row, at - rows[row], grams[at], edges


_CODEC = pa.Codec("zstd")


def pack(column: pa.Array) -> pa.Array:
    """Texts as compressed bytes, which travel through a shuffle at a fraction of their size."""
    column = column.cast(pa.binary())
    return pa.array([len(t).to_bytes(8, "little") + _CODEC.compress(t, asbytes=True) for t in column.to_pylist()], pa.binary())


def unpack(packed: bytes) -> bytes:
    size = int.from_bytes(packed[:8], "little")
    return _CODEC.decompress(packed[8:], size, asbytes=True) if size else b""


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Columns ``key``, ``text`` and ``doc``: the hash that stands for the row."""
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    return rows.withColumn("doc", F.xxhash64("key", "text"))


def packed_texts(texts: DataFrame, wanted: KeyFilter | None = None, mark: str | Column = "doc") -> DataFrame:
    """Keys and compressed texts; with ``wanted`` only rows whose ``mark`` may be in it, so that few travel."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)
    chosen = texts.select("key", "doc", "text", (F.col(mark) if isinstance(mark, str) else mark).alias("mark"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            if shared.value is not None:
                part = part.filter(pa.array(shared.value.holds(part.column("mark").to_numpy())))
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pack(part.column("text"))], names=["key", "doc", "packed"])

    return chosen.mapInArrow(packed, f"key {texts.schema['key'].dataType.simpleString()}, doc bigint, packed binary")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let what runs meanwhile hand rows to Python a few MB at a time, instead of by the thousand.

    Both sides of the hand-over hold whole batches, and with long texts these take most of a task's memory.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back."""
    path = work_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _anchor_table(texts: DataFrame, rule: Passages) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            row, at, node, edge = anchors(*rule.read(part.column("text")), rule)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc").take(pa.array(row)),
                    pa.array(at, pa.int32()),
                    pa.array(node.view(np.int64)),
                    pa.array(edge.view(np.int64)),
                ],
                names=["doc", "at", "node", "edge"],
            )

    return texts.select("doc", "text").mapInArrow(find, "doc bigint, at int, node bigint, edge bigint")


def repeated_anchors(texts: DataFrame, rule: Passages) -> tuple[DataFrame, DataFrame]:
    """Anchors whose whole stretch repeats (``doc``, ``at``), and the edges of branching nodes.

    The second table has one row per distinct edge: ``node``, ``copies`` and one place where it
    occurs (``doc``, ``at``).
    """
    found = stored(_anchor_table(texts, rule), "anchors")
    nodes = found.groupBy("node").agg(F.count("*").alias("n"), F.min("edge").alias("low"), F.max("edge").alias("high"))
    # Stored, so that Spark may split the join at a node that a large share of all anchors has.
    shared = stored(nodes.where("n > 1").select("node", (F.col("low") != F.col("high")).alias("branches")), "shared-nodes")
    met = stored(found.join(shared, "node"), "shared-anchors")
    branching = met.where("branches")
    edges = stored(
        branching.groupBy("node", "edge").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "at")).alias("place")),
        "branching-edges",
    )
    again = branching.join(edges.where("copies > 1").select("node", "edge"), ["node", "edge"])
    whole = met.where("not branches").select("doc", "at").unionByName(again.select("doc", "at"))
    return whole, edges.select("node", "copies", "place.doc", "place.at")


def edge_stretches(
    texts: DataFrame, edges: DataFrame, cut: Callable[[bytes, list[int]], list[tuple[int, bytes]]]
) -> DataFrame:
    """Fetch what ``cut`` takes from the text at each edge's place, grouped and sorted by node.

    ``cut`` gets a text and the anchors in it, and returns for each a number and some bytes.
    """
    places = stored(edges.groupBy("doc").agg(F.collect_list(F.struct("node", "copies", "at")).alias("places")), "edge-places")
    joined = packed_texts(texts, KeyFilter.of(places, "doc")).dropDuplicates(["doc"]).join(places, "doc").select("doc", "packed", "places")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, packed, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = cut(unpack(packed), [p["at"] for p in places])
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": [p["node"] for p in places],
                        "doc": [doc] * len(places),
                        "at": pa.array([p["at"] for p in places], pa.int32()),
                        "copies": [p["copies"] for p in places],
                        "before": pa.array([f[0] for f in found], pa.int32()),
                        "stretch": pa.array([f[1] for f in found], pa.binary()),
                    }
                )

    schema = "node bigint, doc bigint, at int, copies bigint, before int, stretch binary"
    return joined.mapInArrow(fetch, schema).repartition("node").sortWithinPartitions("node")


def whole_nodes(batches: Iterator[pa.RecordBatch], least_rows: int = 4096) -> Iterator[pa.Table]:
    """Regroup rows that come sorted by node, so that each table holds all rows of its nodes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < least_rows:
            continue
        table = pa.Table.from_batches(held)
        nodes = table.column("node").to_numpy()
        cut = int(np.flatnonzero(nodes != nodes[-1])[-1]) + 1 if nodes[0] != nodes[-1] else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


SPAN_SCHEMA = "doc bigint, first int, end int"


def span_batch(doc: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"doc": pa.array(doc, pa.int64()), "first": pa.array(first, pa.int32()), "end": pa.array(end, pa.int32())}
    )


def covered_spans(whole: DataFrame, partial: DataFrame, rule: Passages) -> DataFrame:
    """Per text, the spans of units that repeated passages cover: arrays of first and end, unmerged."""
    full = whole.select(
        "doc", F.greatest(F.col("at") - rule.reach, F.lit(0)).alias("first"), (F.col("at") + rule.window).alias("end")
    )
    spans = full.unionByName(partial.select("doc", "first", "end")).distinct()
    return spans.groupBy("doc").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def covered(spans: list[dict] | None, size: int) -> np.ndarray:
    """Which of ``size`` units the spans cover."""
    steps = np.zeros(size + 1, np.int64)
    if spans:
        first = np.array([s["first"] for s in spans])
        end = np.minimum([s["end"] for s in spans], size)
        np.add.at(steps, first, 1)
        np.add.at(steps, end, -1)
    return np.cumsum(steps[:-1]) > 0


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def rewrite(texts: DataFrame, spans: DataFrame, schema: str, row: Callable[[bytes, list | None], tuple]) -> DataFrame:
    """Join each text with its spans and let ``row`` make the output columns after the key."""
    kind = texts.schema["key"].dataType.simpleString()
    joined = packed_texts(texts).join(spans, "doc", "left").select("key", "packed", "spans")
    arrow = [f.split(":") for f in schema.split(", ")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [row(unpack(p.as_py()), s.as_py()) for p, s in zip(batch.column(1), batch.column(2), strict=True)]
            columns = [pa.array([r[i] for r in out], pa.type_for_alias(t)) for i, (_, t) in enumerate(arrow)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["key", *(n for n, _ in arrow)])

    ddl = ", ".join(f"{n} {'bigint' if t == 'int64' else t}" for n, t in arrow)
    return joined.mapInArrow(apply, f"key {kind}, {ddl}")
