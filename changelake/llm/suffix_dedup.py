"""Remove byte strings that repeat anywhere in the corpus, by sorting the suffixes that can share them.

Suffixes are sorted from anchors only (see ``repeats``): equal strings of 400 bytes hold equal anchors,
and suffixes with unlike anchors share no such string. Stretches around an anchor that are equal by hash
repeat as they are. The other suffixes of one anchor, and the bytes before it read backwards, are put in
order by a deep-shallow sort: a multikey quicksort over eight-byte symbols to a shallow depth, then a
blind trie for each group that is still tied. The common prefixes of
neighbours then say, for every distance from the anchor, which strings are the same.

Texts count as UTF-8 bytes and strings never cross texts. Every byte that a repeated string covers
goes, in all copies; strings are judged on the input, not on what is left.

Defined results: null, empty and short texts stay whole; repeated rows repeat each other; what is left
of a text may begin or end within a character, so it is returned as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.repeats import (
    SPAN_SCHEMA,
    Passages,
    covered,
    covered_spans,
    edge_stretches,
    keyed_texts,
    repeated_anchors,
    rewrite,
    span_batch,
    whole_nodes,
)

WINDOW_BYTES = 400
ANCHOR_BYTES = 100
SHALLOW_SYMBOLS = 4


def blind_trie_order(texts: list[bytes]) -> list[int]:
    """The order of byte strings, by a trie that keeps only the bytes at which they differ.

    A string first follows those bytes to some leaf, then one comparison with that leaf tells where
    it branches off.
    """
    # A branch is [depth, {byte at depth: child}], a leaf the list of equal strings; -1: the end.
    byte = lambda text, depth: text[depth] if depth < len(text) else -1
    root: list = [0]
    for i, text in enumerate(texts[1:], 1):
        at = root
        while isinstance(at, tuple):
            depth, children = at
            at = children.get(byte(text, depth)) or next(iter(children.values()))
        other = texts[at[0]]
        size = min(len(text), len(other))
        unlike = int.from_bytes(text[:size]) ^ int.from_bytes(other[:size])
        shared = size - -(-unlike.bit_length() // 8)
        if shared == len(text) == len(other):
            at.append(i)
            continue
        above, at = None, root
        while isinstance(at, tuple) and at[0] < shared:
            above, at = at, at[1][byte(text, at[0])]
        if isinstance(at, tuple) and at[0] == shared:
            at[1][byte(text, shared)] = [i]
            continue
        branch = (shared, {byte(other, shared): at, byte(text, shared): [i]})
        if above is None:
            root = branch
        else:
            above[1][byte(text, above[0])] = branch
    order, stack = [], [root]
    while stack:
        at = stack.pop()
        if isinstance(at, tuple):
            stack += [at[1][b] for b in sorted(at[1], reverse=True)]
        else:
            order += at
    return order


def deep_shallow_order(groups: np.ndarray, texts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sort byte strings (rows padded with zeros) within their groups."""
    symbols = np.zeros((len(texts), SHALLOW_SYMBOLS * 8), np.uint8)
    width = min(texts.shape[1], symbols.shape[1])
    symbols[:, :width] = texts[:, :width]
    symbols = symbols.view(">u8").astype(np.uint64)
    order = np.argsort(groups, kind="stable")
    tied = groups[order]
    for depth in range(SHALLOW_SYMBOLS):
        order = order[np.lexsort((symbols[order, depth], tied))]
        value = symbols[order, depth]
        tied = np.cumsum(np.append(True, (tied[1:] != tied[:-1]) | (value[1:] != value[:-1])))
    cuts = np.flatnonzero(np.append(True, tied[1:] != tied[:-1]))
    ends = np.append(cuts, len(order))[1:]
    for a, b in zip(cuts[ends - cuts > 1].tolist(), ends[ends - cuts > 1].tolist(), strict=True):
        part = order[a:b]
        order[a:b] = part[blind_trie_order([texts[i, : sizes[i]].tobytes() for i in part])]
    return order


def common_prefixes(groups: np.ndarray, texts: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each string, in sorted order, shares with the one before it in its group."""
    out = np.zeros(len(order), np.int64)
    for a in range(1, len(order), 4096):
        now, before = order[a : a + 4096], order[a - 1 : a + 4095][: len(order[a : a + 4096])]
        unlike = texts[now] != texts[before]
        shared = np.where(unlike.any(axis=1), unlike.argmax(axis=1), texts.shape[1])
        shared = np.minimum(shared, np.minimum(sizes[now], sizes[before]))
        out[a : a + 4096] = np.where(groups[now] == groups[before], shared, -1)
    out[:1] = -1
    return out


def _matrix(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in parts])
    out = np.zeros((len(parts), max(1, sizes.max(initial=0))), np.uint8)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(parts), np.uint8)
    return out, sizes


def shared_reach(groups: np.ndarray, before: list[bytes], after: list[bytes], rule: Passages) -> tuple[np.ndarray, ...]:
    """How far before its anchor the first and the last string begins that a suffix shares; -1: none.

    ``before`` are the bytes before each anchor, last one first, ``after`` those from the anchor on.
    """
    n = len(groups)
    sides = []
    for parts in (before, after):
        texts, sizes = _matrix(parts)
        order = deep_shallow_order(groups, texts, sizes)
        sides.append((order, common_prefixes(groups, texts, sizes, order)))
    (left_order, left_lcp), (right_order, right_lcp) = sides
    farthest, nearest = np.full(n, -1), np.full(n, -1)
    left, right = np.empty(n, np.int64), np.empty(n, np.int64)
    for back in range(rule.reach + 1):
        left[left_order] = np.cumsum(left_lcp < back)
        right[right_order] = np.cumsum(right_lcp < rule.window - back)
        key = left * (n + 1) + right
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        if same.any():
            alike = np.zeros(n, bool)
            alike[order[1:][same]] = alike[order[:-1][same]] = True
            farthest[alike] = back
            nearest[alike & (nearest < 0)] = back
    return farthest, nearest


def _bytes_around(rule: Passages):
    def cut(text: bytes, anchors: list[int]) -> list[tuple[int, bytes]]:
        return [(min(at, rule.reach), text[max(0, at - rule.reach) : at + rule.window]) for at in anchors]

    return cut


def _repeated_ends(rule: Passages):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in whole_nodes(batches):
            before, stretch = nodes.column("before").to_pylist(), nodes.column("stretch").to_pylist()
            farthest, nearest = shared_reach(
                nodes.column("node").to_numpy(),
                [s[:b][::-1] for s, b in zip(stretch, before, strict=True)],
                [s[b:] for s, b in zip(stretch, before, strict=True)],
                rule,
            )
            some = np.flatnonzero(farthest >= 0)
            at = nodes.column("at").to_numpy()[some]
            yield span_batch(nodes.column("doc").to_numpy()[some], at - farthest[some], at - nearest[some] + rule.window)

    return compare


def drop_repeated_bytes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES
) -> DataFrame:
    """Per row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left."""
    rule = Passages(window, anchor, of_words=False)
    texts = keyed_texts(docs, key, text)
    whole, edges = repeated_anchors(texts, rule)
    ends = edge_stretches(texts, edges, _bytes_around(rule)).mapInArrow(_repeated_ends(rule), SPAN_SCHEMA)

    def clean(content: bytes, spans: list | None) -> tuple:
        if not spans:
            return len(content), 0, 0, content
        gone = covered(spans, len(content))
        begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return len(content), int(gone.sum()), begins, np.frombuffer(content, np.uint8)[~gone].tobytes()

    schema = "n_bytes:int64, n_removed:int64, n_spans:int64, kept:binary"
    return rewrite(texts, covered_spans(whole, ends, rule), schema, clean).withColumnRenamed("key", key)


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once repeated byte strings are gone, as counts and a digest."""
    left = drop_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
