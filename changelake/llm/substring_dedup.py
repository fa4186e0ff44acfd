"""Remove word passages that repeat anywhere in the corpus, by a sparse graph of its texts.

The graph's nodes are runs of 12 words that stand out by their hash, its edges the stretches of up to
58 words around them. Edges that repeat, and nodes that do not branch, are repeated passages as they
are; the words that they cover are marked text by text, where passages may overlap. At branching nodes
the stretches are fetched from their source coordinates and every passage in them is compared, which
settles to the word where a repeated span ends.

A passage is 35 consecutive words ``[^\\x20\\x09-\\x0D]+`` of one text; each word that a repeated
passage covers goes, in all copies. Passages are judged on the input, not on what is left.

Defined results: null, empty and short texts keep all their words; repeated rows repeat each other;
columns besides key and text stay as they are.
"""

from __future__ import annotations

import re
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
from changelake.llm.text_arrays import RangeHash, mix

WINDOW_WORDS = 35
NODE_WORDS = 12
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _window_hashes(rule: Passages):
    def cut(text: bytes, anchors: list[int]) -> list[tuple[int, bytes]]:
        """For each anchor the hashes of all passages through it, and how far before it they begin."""
        codes, _ = rule.read(pa.array([text], pa.binary()))
        hashes = RangeHash(codes).windows(rule.window)
        first = [max(0, at - rule.reach) for at in anchors]
        return [(at - a, hashes[a : at + 1].tobytes()) for at, a in zip(anchors, first, strict=True)]

    return cut


def _repeated_ends(rule: Passages):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in whole_nodes(batches):
            parts = [np.frombuffer(s.as_buffer(), np.uint64) for s in nodes.column("stretch")]
            sizes = np.array([len(p) for p in parts])
            edge = np.repeat(np.arange(len(parts)), sizes)
            place = np.arange(len(edge)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            before = nodes.column("before").to_numpy()
            # Neighbouring anchors see the same passage; only passages seen from one node, at one
            # distance from it, are compared.
            seen_from = nodes.column("node").to_numpy().view(np.uint64)[edge] + (before[edge] - place).astype(np.uint64)
            keys = mix(np.concatenate(parts) ^ mix(seen_from))
            _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
            hit = np.flatnonzero(times[which] > 1)
            some, at = np.unique(edge[hit], return_index=True)
            last = np.append(at, len(hit))[1:] - 1
            begin = (nodes.column("at").to_numpy() - before)[some]
            yield span_batch(
                nodes.column("doc").to_numpy()[some], begin + place[hit[at]], begin + place[hit[last]] + rule.window
            )

    return compare


def repeated_spans(texts: DataFrame, rule: Passages) -> DataFrame:
    """Per text hash ``doc``, the spans of words that repeated passages cover."""
    whole, edges = repeated_anchors(texts, rule)
    ends = edge_stretches(texts, edges, _window_hashes(rule)).mapInArrow(_repeated_ends(rule), SPAN_SCHEMA)
    return covered_spans(whole, ends, rule)


def drop_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS, node: int = NODE_WORDS
) -> DataFrame:
    """Per row: ``key``, ``n_words``, ``n_removed`` and ``kept``, the text without its repeated words.

    A word goes with the white space after it, the rest of the text stays as it is.
    """
    rule = Passages(window, node, of_words=True)
    texts = keyed_texts(docs, key, text)

    def clean(content: bytes, spans: list | None) -> tuple:
        begins = [m.start() for m in _WORD.finditer(content)]
        gone = covered(spans, len(begins))
        if not gone.any():
            return len(begins), 0, content.decode()
        ends = [*begins[1:], len(content)]
        kept = [content[: begins[0]], *(content[a:b] for a, b, g in zip(begins, ends, gone.tolist(), strict=True) if not g)]
        return len(begins), int(gone.sum()), b"".join(kept).decode()

    cleaned = rewrite(texts, repeated_spans(texts, rule), "n_words:int64, n_removed:int64, kept:string", clean)
    return cleaned.withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once repeated passages are gone, as counts and a digest."""
    left = drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
