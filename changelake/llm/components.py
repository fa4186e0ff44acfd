"""Connected components of large link tables, and joins that look for links within groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.repeats import stored

LINKS = "a bigint, b bigint"
# About so many rows stream past a block in one task.
VISITORS = 1 << 13


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each id to the smallest id it is connected with; those have none."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(ids))
    while (label[left] != label[right]).any():
        one, other = label[left], label[right]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label[label] != label).any():
            label = label[label]
    far = np.flatnonzero(label != np.arange(len(ids)))
    return ids[far], ids[label[far]]


def connecting(hit: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect the same ids as all true cells of ``hit`` (``ids`` by ``others``) do."""
    some, which = np.nonzero(hit)
    first = np.flatnonzero(np.append(True, some[1:] != some[:-1])) if len(some) else some
    chain = np.unique(np.stack([which[:-1], which[1:]], 1)[some[1:] == some[:-1]], axis=0) if len(some) else np.zeros((0, 2), int)
    return stars(
        np.concatenate([ids[some[first]], others[chain[:, 0]]]),
        np.concatenate([others[which[first]], others[chain[:, 1]]]),
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held_a, held_b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        held_a = np.concatenate([held_a, batch.column(0).to_numpy()])
        held_b = np.concatenate([held_b, batch.column(1).to_numpy()])
        if len(held_a) > 1 << 18:
            held_a, held_b = stars(held_a, held_b)
        if len(held_a) > 1 << 21:
            yield pa.RecordBatch.from_pydict({"a": held_a, "b": held_b})
            held_a, held_b = held_a[:0], held_b[:0]
    held_a, held_b = stars(held_a, held_b)
    yield pa.RecordBatch.from_pydict({"a": held_a, "b": held_b})


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id connected with it, for every id in a link (``a``, ``b``).

    Each task first contracts the links it holds. Then links move, round by round, to the smallest
    neighbour of either end, until every id is linked to the smallest of its component alone.
    """
    spark = links.sparkSession
    now = stored(links.select("a", "b").where("a != b").mapInArrow(_contract, LINKS).distinct(), "links")
    while True:
        # Large star: every id points its larger neighbours at its smallest one.
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Small star: every id points its smaller neighbours and itself at the smallest of them.
        moved = moved.where("a != b").distinct()
        down = moved.groupBy("a").agg(F.min("b").alias("least"))
        again = moved.join(down, "a")
        new = again.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            down.select("a", F.col("least").alias("b"))
        )
        new = stored(new.where("a != b").mapInArrow(_contract, LINKS).distinct(), "links")
        # Done once no id is both pointed at and pointing.
        ends = new.select("a").join(new.select(F.col("b").alias("a")), "a", "left_semi").limit(1).count()
        twice = 0 if ends else new.groupBy("a").count().where("count > 1").limit(1).count()
        now = new
        if not ends and not twice:
            break
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def links_within(
    rows: DataFrame,
    load: Callable[[list[bytes]], object],
    linked: Callable[[object, object], np.ndarray],
    block_rows: int = 1024,
) -> tuple[DataFrame, DataFrame]:
    """Compare rows of one cell with each other and return link counts and links that connect them.

    ``rows`` has ``cell``, ``id``, ``weight``, ``payload`` and ``guest``: guests are compared with the
    other rows of a cell, not among themselves. A cell of any size is cut into blocks that are tasks
    of their own; a task holds one block and lets some of the rows to be compared with it stream past, so
    that no task grows with its cell. Of two blocks one is visited by the other, in turns around the cell.
    ``load`` prepares payloads, ``linked`` compares two prepared groups and returns a boolean matrix.

    The counts (``id``, ``n_links``) add up the weights of linked rows. The links (``a``, ``b``) are
    few, but connect the same ids as all links would.
    """
    sizes = rows.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("guest")) / block_rows).cast("int").alias("blocks"),
        F.ceil((F.count("*") + F.count_if("guest")) / (2 * VISITORS)).cast("int").alias("turns"),
    )
    place = F.xxhash64("id")
    placed = rows.join(sizes.where("blocks > 0"), "cell").withColumns(
        {"own": F.pmod(place, F.col("blocks")).cast("int"), "turn": F.pmod(F.shiftright(place, 20), F.col("turns")).cast("int")}
    )
    stop = lambda block, turn, visits: F.struct(block.cast("int").alias("block"), turn.alias("turn"), F.lit(visits).alias("visits"))
    around = F.sequence(F.lit(0), F.col("blocks") - 1)
    # Blocks half the way round are met once, from the first half.
    far = lambda d: (d > 0) & ((2 * d < F.col("blocks")) | (2 * d == F.col("blocks")) & (2 * F.col("own") < F.col("blocks")))
    visits = F.transform(F.filter(around, far), lambda d: stop((F.col("own") + d) % F.col("blocks"), F.col("turn"), True))
    at_home = F.transform(F.sequence(F.lit(0), F.col("turns") - 1), lambda t: stop(F.col("own"), t, False))
    stops = F.when(F.col("guest"), F.transform(around, lambda b: stop(b, F.col("turn"), True))).otherwise(F.concat(at_home, visits))
    dealt = placed.select("cell", F.inline(stops), "id", "weight", "payload")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, home, home_ids, home_weights, waiting = None, None, None, None, []

        def meet(ids, weights, group, itself) -> pa.RecordBatch:
            hit = linked(group, home)
            if itself:
                np.fill_diagonal(hit, False)
            counts = hit @ home_weights
            a, b = connecting(hit, ids, home_ids)
            back = np.zeros(0, np.int64) if itself else weights @ hit
            all_ids = np.concatenate([ids, home_ids[: len(back)], a])
            other = np.concatenate([ids, home_ids[: len(back)], b])
            n = np.concatenate([counts, back, np.zeros(len(a), np.int64)])
            keep = (n > 0) | (all_ids != other)
            return pa.RecordBatch.from_pydict({"a": all_ids[keep], "b": other[keep], "n": n[keep].astype(np.int64)})

        def settle() -> Iterator[pa.RecordBatch]:
            """The home block is complete: prepare it and, in one of its tasks, compare it with itself."""
            nonlocal home, home_ids, home_weights, waiting
            home_ids, home_weights = np.array([w[0] for w in waiting], np.int64), np.array([w[1] for w in waiting], np.int64)
            home, waiting = load([w[2] for w in waiting]), []
            if at[2] == 0:
                yield meet(home_ids, home_weights, home, True)

        for batch in batches:
            parts = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            cells, blocks, turns, visits = parts
            new = np.append(True, np.any([p[1:] != p[:-1] for p in parts], axis=0))
            cuts = np.append(np.flatnonzero(new), batch.num_rows)
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                task = (cells[start], blocks[start], turns[start])
                if task != at:
                    if waiting:
                        yield from settle()
                    at, home, waiting = task, None, []
                ids, weights, payloads = (batch.column(i).slice(start, end - start) for i in (4, 5, 6))
                if not visits[start]:
                    waiting += zip(ids.to_pylist(), weights.to_pylist(), payloads.to_pylist(), strict=True)
                    continue
                if waiting:
                    yield from settle()
                if home is None:
                    continue
                for k in range(0, end - start, block_rows):
                    some = slice(k, k + block_rows)
                    yield meet(ids.to_numpy()[some], weights.to_numpy()[some], load(payloads.to_pylist()[some]), False)
        if waiting:
            yield from settle()

    order = ["cell", "block", "turn", "visits"]
    found = stored(
        dealt.repartition("cell", "block", "turn").sortWithinPartitions(*order).mapInArrow(compare, f"{LINKS}, n bigint"), "compared"
    )
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    return counts, found.where("a != b").select("a", "b")
