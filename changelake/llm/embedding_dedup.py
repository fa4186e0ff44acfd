"""Near-duplicate embeddings: every pair of vectors with a cosine of at least 0.95, and their components.

Pivots, a sample of the vectors, part them: each vector lives in the cell of its nearest pivot, and cells
are cut into blocks of a few thousand vectors. Unit vectors with that cosine lie within a fixed distance
of each other, so by the triangle inequality two cells far enough apart hold no pair; blocks of all other
cells are compared with each other in double precision. Blocks are stored once and read by the tasks that
compare them. So what is moved and stored grows with the vectors, although the comparisons grow with
their square where vectors lie about equally far apart.

Defined results: vectors that are null, zero or hold null or non-finite components have no links and
are their own component; equal vectors link; vectors of unlike lengths never link; rows that share an
id count as one vector each and share a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from changelake.llm.components import connected_components, connecting, stars
from changelake.llm.repeats import stored

LEAST_COSINE = 0.95
CELL_ROWS = 8192
BLOCK_ROWS = 4096
# So many rows of a block are compared at once with another block.
STRIP_ROWS = 512
MAX_PIVOTS = 512
# Room for rounding in distances; it only makes more cells meet.
SLACK = 1e-6


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large or small components neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * some @ others.T))


def _links_between(
    ids: np.ndarray, vectors: np.ndarray, other_ids: np.ndarray, others: np.ndarray, least: float, itself: bool
) -> pa.RecordBatch:
    """Number of links of every linked id (``n``), and links that connect what all of them connect (``n`` 0)."""
    counts, back = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
    found = [(ids[:0], ids[:0])]
    # Single precision rules out most pairs at half the cost; the room is wider than its rounding errors.
    rough, room = others.astype(np.float32).T, 1e-5 + 2.0**-22 * vectors.shape[1]
    for k in range(0, len(ids), STRIP_ROWS):
        near = vectors[k : k + STRIP_ROWS].astype(np.float32) @ rough >= least - room
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            continue
        rows += k
        hit = vectors[rows] @ others[columns].T >= least
        if itself:
            hit &= rows[:, None] != columns
        else:
            back[columns] += hit.sum(axis=0)
        counts[rows] += hit.sum(axis=1)
        found.append(connecting(hit, ids[rows], other_ids[columns]))
    a, b = stars(*(np.concatenate(ends) for ends in zip(*found, strict=True)))
    linked = np.concatenate([ids[counts > 0], other_ids[back > 0]])
    n = np.concatenate([counts[counts > 0], back[back > 0], np.zeros(len(a), np.int64)])
    return pa.RecordBatch.from_pydict({"a": np.concatenate([linked, a]), "b": np.concatenate([linked, b]), "n": n})


def link_embeddings(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = LEAST_COSINE
) -> DataFrame:
    """Per row: ``key``, ``n_links``, ``component_id`` (the smallest key reachable) and ``kept``."""
    single = table.schema[vector].dataType.elementType == FloatType()
    kind = np.dtype(np.float32 if single else np.float64)
    values = F.col(f"`{vector}`").cast("array<float>" if single else "array<double>")
    rows = table.select(F.col(f"`{key}`").cast("long").alias("id"), values.alias("v"))
    sound = rows.where("id is not null and size(v) > 0 and exists(v, x -> x != 0)").where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    sizes = sound.groupBy(F.size("v").alias("size")).count().collect()
    distance = float(np.sqrt(max(0.0, 2 - 2 * least)))
    pivots = {}
    for size, count in sizes:
        wanted = int(min(MAX_PIVOTS, -(-count // CELL_ROWS)))
        some = sound.where(F.size("v") == size).orderBy(F.xxhash64("id"), "v").limit(wanted).select("v").collect()
        pivots[size] = unit_rows(np.unique(np.array([r["v"] for r in some], np.float64), axis=0))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                vectors = part.column(1).flatten().to_numpy().reshape(-1, size)
                far = _distances(unit_rows(vectors.astype(np.float64)), pivots[size])
                yield pa.RecordBatch.from_pydict(
                    {
                        "cell": far.argmin(axis=1) + int(size) * MAX_PIVOTS,
                        "far": far.min(axis=1),
                        "id": part.column(0),
                        "vector": pa.array([v.tobytes() for v in vectors], pa.binary()),
                    }
                )

    placed = sound.mapInArrow(assign, "cell bigint, far double, id bigint, vector binary")
    # One row per cell, of which there are a few hundred.
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.max("far").alias("radius"), F.count("*").alias("rows")).collect()}
    plan = []
    for size, centres in pivots.items():
        own = [c for c in cells if c // MAX_PIVOTS == size]
        at, reach = centres[[c % MAX_PIVOTS for c in own]], np.array([cells[c]["radius"] for c in own])
        meet = _distances(at, at) <= reach[:, None] + reach + distance + SLACK
        plan += [(c, -(-cells[c]["rows"] // BLOCK_ROWS), [o for o, m in zip(own, near, strict=True) if m]) for c, near in zip(own, meet, strict=True)]
    plan = table.sparkSession.createDataFrame(plan, "cell bigint, blocks bigint, meets array<bigint>")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [m.values for m in batch.column(3)]
            ids = pa.array([m.field(0).to_numpy().tobytes() for m in members], pa.binary())
            vectors = pa.array([b"".join(m.field(1).to_pylist()) for m in members], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], ids, vectors], names=["cell", "block", "meets", "ids", "vectors"])

    block = F.pmod(F.xxhash64("id", "vector"), F.col("blocks")).alias("block")
    grouped = placed.join(F.broadcast(plan), "cell").groupBy("cell", block).agg(
        F.first("meets").alias("meets"), F.collect_list(F.struct("id", "vector")).alias("members")
    )
    blocks = stored(grouped.mapInArrow(pack, "cell bigint, block bigint, meets array<bigint>, ids binary, vectors binary"), "blocks")

    def load(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(ids, np.int64)
        return ids, unit_rows(np.frombuffer(vectors, kind).reshape(len(ids), -1).astype(np.float64))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for itself, *pair in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                yield _links_between(*load(*pair[:2]), *load(*pair[2:]), least, itself)

    # Every pair of blocks once. The hint has tasks read both sides from storage, so neither is shuffled or broadcast.
    a, b = blocks.alias("a"), blocks.drop("meets").alias("b").hint("shuffle_replicate_nl")
    pairs = a.join(b, F.expr("array_contains(a.meets, b.cell) and struct(a.cell, a.block) <= struct(b.cell, b.block)"))
    pairs = pairs.selectExpr("a.cell = b.cell and a.block = b.block as itself", "a.ids", "a.vectors", "b.ids", "b.vectors")
    compared = stored(pairs.toDF("itself", "ids", "vectors", "other_ids", "others").mapInArrow(compare, "a bigint, b bigint, n bigint"), "compared")
    counts = compared.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    links = compared.where("a != b").select("a", "b")
    found = rows.select("id").join(counts, "id", "left").join(connected_components(links), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return link_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))
