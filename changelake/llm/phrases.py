"""Collocations of each language: phrases whose words stand together more often than chance.

Texts are parsed into chunks that begin at trigger words, chosen by the hash of the word, and reach a few
words into the next chunk. The same passage gives the same chunks wherever it stands, so a corpus with many
copies shrinks to a dictionary of distinct chunks and how often each occurs. Phrases are counted in the
dictionary, times those frequencies; a phrase belongs to the chunk in which it begins before the overlap, so
each occurrence counts once.

Counting goes by length: pairs are only looked for where both words are frequent enough, and phrases where all
their pairs are. Pairs are first counted by a short hash, as most are rare and their texts need not be moved.
What is frequent travels to the tasks as a filter of fixed size that may let through too much, never too
little; sums over all tasks decide.

Words and pieces: A-Z count as lower case; ``[.,;:!?\\x0A-\\x0D]`` ends a piece, and no phrase goes beyond
one; words are ``[^\\x20\\x09]+``.

Defined results: null and empty texts hold no words; a null language is ``und``; repeated rows count each
time; an empty table gives no rows. A word may have any length, and so may a piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.llm.key_filter import KeyFilter
from changelake.llm.repeats import stored
from changelake.llm.text_arrays import LOWER, Words, mix, text_bytes, text_keys, text_slices, word_table

MOST_WORDS = 5
LEAST_COUNT = 100
MOST_PHRASES = 2000
# A longer phrase replaces those in it if it has at least this share, in percent, of their occurrences.
REPLACING_SHARE = 100
TRIGGER_PERIOD = 24
PARTS = 64
# Pairs that share the first bits of their hash count as one until their texts are counted.
PAIR_BITS = 40

_PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_WORD_BYTES = word_table(b" \t" + _PIECE_ENDS)
_ENDS_PIECE = ~word_table(_PIECE_ENDS)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def parse_chunks(column: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The chunks of a text column: row, words joined by a space, and how many words precede the overlap."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = Words(data, offsets, _WORD_BYTES)
    n = len(words)
    if not n:
        return np.zeros(0, np.int64), [], np.zeros(0, np.int64)
    rows = words.row_of()
    breaks = np.cumsum(_ENDS_PIECE[data])[words.starts]
    new_piece = np.append(True, (rows[1:] != rows[:-1]) | (breaks[1:] != breaks[:-1]))
    begins = np.flatnonzero(new_piece | (words.hashes() % np.uint64(TRIGGER_PERIOD) == 0))
    ends = np.append(begins, n)[1:]
    piece_begins = np.append(np.flatnonzero(new_piece), n)
    piece_ends = piece_begins[np.searchsorted(piece_begins, begins, side="right")]
    last = np.minimum(ends + MOST_WORDS - 1, piece_ends) - 1

    # Of what stands between two words only one byte stays, as a space.
    keep = _WORD_BYTES[data]
    after = words.ends[words.ends < len(data)]
    after = after[~keep[after]]
    keep[after] = True
    data[after] = ord(" ")
    place = np.append(0, np.cumsum(keep))
    text = data[keep].tobytes()
    spans = zip(place[words.starts[begins]].tolist(), place[words.ends[last]].tolist(), strict=True)
    return rows[begins], [text[a:b] for a, b in spans], ends - begins


def chunk_dictionary(texts: DataFrame) -> DataFrame:
    """Distinct chunks of each language (``lang``, ``text``) as ``lang``, ``chunk``, ``own`` and ``times``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows, chunks, own = parse_chunks(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(rows)), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(own, pa.int32())],
                names=["lang", "chunk", "own"],
            )

    chunks = texts.mapInArrow(parse, "lang string, chunk string, own int")
    return chunks.groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def phrase_keys(lang: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from those of their language and words."""
    return reduce(lambda key, word: mix(key * _STEP + word), words, lang)


class ChunkWords:
    """The words of a batch of chunks, numbered, with what is needed to count phrases that begin at each."""

    def __init__(self, batch: pa.RecordBatch):
        lists = pc.split_pattern(batch.column("chunk"), " ")
        lengths = pc.list_value_length(lists).to_numpy()
        words, langs = lists.flatten().dictionary_encode(), batch.column("lang").dictionary_encode()
        self.langs, self.words = langs.dictionary, words.dictionary
        self.id = words.indices.to_numpy().astype(np.int64)
        self.lang = np.repeat(langs.indices.to_numpy(), lengths).astype(np.int64)
        self.times = np.repeat(batch.column("times").to_numpy(), lengths)
        place = np.arange(len(self.id)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.left = np.repeat(lengths, lengths) - place
        self.own = place < np.repeat(batch.column("own").to_numpy(), lengths)
        self.lang_key = text_keys(self.langs)[self.lang]
        self.word_key = text_keys(self.words)[self.id]

    def frequent(self, filter_: KeyFilter, size: int) -> np.ndarray:
        """For each word, whether the phrase of ``size`` words that begins there may be frequent."""
        n = max(0, len(self.id) - size + 1)
        found = np.zeros(len(self.id), bool)
        found[:n] = filter_.holds(phrase_keys(self.lang_key[:n], [self.word_key[i : n + i] for i in range(size)]))
        return found & (self.left >= size)

    def count_pairs(self, wanted: np.ndarray) -> pa.RecordBatch:
        """Short hashes of the pairs that begin at ``wanted`` words, and how often they occur."""
        at = np.flatnonzero(wanted & self.own & (self.left >= 2))
        keys = phrase_keys(self.lang_key[at], [self.word_key[at], self.word_key[at + 1]])
        short, code = np.unique(keys >> np.uint64(64 - PAIR_BITS), return_inverse=True)
        times = np.zeros(len(short), np.int64)
        np.add.at(times, code, self.times[at])
        return pa.RecordBatch.from_arrays([pa.array(short.view(np.int64)), pa.array(times)], names=["key", "f"])

    def count(self, size: int, wanted: np.ndarray) -> pa.RecordBatch:
        """Distinct phrases of ``size`` words that begin at ``wanted`` words, and how often they occur."""
        at = np.flatnonzero(wanted & self.own & (self.left >= size))
        code = self.lang[at]
        for i in range(size):
            _, code = np.unique(code * len(self.words) + self.id[at + i], return_inverse=True)
        _, first = np.unique(code, return_index=True)
        times = np.zeros(len(first), np.int64)
        np.add.at(times, code, self.times[at])
        parts = [self.words.take(pa.array(self.id[at[first] + i])) for i in range(size)]
        phrases = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]
        return pa.RecordBatch.from_arrays(
            [self.langs.take(pa.array(self.lang[at[first]])), phrases, pa.array(np.full(len(first), size, np.int32)), pa.array(times)],
            names=["lang", "phrase", "size", "f"],
        )


def in_a_row(fit: np.ndarray, n: int) -> np.ndarray:
    """For each word, whether it and the next ``n - 1`` are marked."""
    found = fit.copy()
    for i in range(1, n):
        found[: len(fit) - i] &= fit[i:]
    return found


def frequent_pairs(dictionary: DataFrame, single: DataFrame, least: int) -> KeyFilter:
    """A filter of all pairs of words that occur at least ``least`` times; ``single`` holds the words that do."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = phrase_keys(text_keys(batch.column("lang")), [text_keys(batch.column("phrase"))])
            yield pa.RecordBatch.from_pydict({"key": key.view(np.int64)})

    words_filter = KeyFilter.of(single.select("lang", "phrase").mapInArrow(keys, "key bigint"), "key")
    shared = dictionary.sparkSession.sparkContext.broadcast(words_filter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "chunk", limit=1 << 23):
            words = ChunkWords(batch)
            yield words.count_pairs(in_a_row(words.frequent(shared.value, 1), 2))

    found = dictionary.mapInArrow(count, "key bigint, f bigint").groupBy("key").agg(F.sum("f").alias("f"))
    return KeyFilter.of(found.where(F.col("f") >= least).select(F.shiftleft("key", 64 - PAIR_BITS).alias("key")), "key")


def count_phrases(dictionary: DataFrame, sizes: list[int], least: int, pairs: KeyFilter | None = None) -> DataFrame:
    """Phrases of the given sizes that occur at least ``least`` times: ``lang``, ``phrase``, ``size`` and ``f``.

    With ``pairs``, only phrases that consist of such pairs are counted.
    """
    shared = pairs and dictionary.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "chunk", limit=1 << 23):
            words = ChunkWords(batch)
            fit = words.frequent(shared.value, 2) if shared else np.ones(len(words.id), bool)
            for size in sizes:
                yield words.count(size, in_a_row(fit, size - 1))

    found = dictionary.mapInArrow(count, "lang string, phrase string, size int, f bigint")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def mine_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, most: int = MOST_PHRASES
) -> DataFrame:
    """The ``most`` best phrases of 2 to 5 words of each language, of those that occur ``least`` times or more.

    ``a`` is how often a phrase occurs, ``n`` how many words its language has. Cut in two, its parts occur
    ``l`` and ``r`` times; ``score`` is floor(1000 a n / (l r)) at the cut where that is lowest. A phrase is
    left out if a longer one holds it and occurs as often.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    dictionary = stored(chunk_dictionary(texts), "phrase-chunks")
    words = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    single = stored(count_phrases(dictionary, [1], least), "frequent-words")
    pairs = frequent_pairs(dictionary, single, least)
    candidates = stored(count_phrases(dictionary, [*range(2, MOST_WORDS + 1)], least, pairs), "frequent-phrases")
    counts = single.unionByName(candidates).select("lang", "phrase", "f")
    cuts = _scored_cuts(candidates, counts, words)
    kept = cuts.join(_replaced(candidates), ["lang", "phrase"], "left_anti")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # Ranked within parts of a language first, so that no task ranks all phrases of one.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*best)
    good = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    return (
        good.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
        .where(F.col("rank") <= most)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def _scored_cuts(candidates: DataFrame, counts: DataFrame, words: DataFrame) -> DataFrame:
    """Each candidate with its lowest-scoring cut; at equal scores the one with the shortest first part."""
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    cuts = (
        candidates.withColumn("words", F.split("phrase", " "))
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .select("lang", "phrase", "f", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    )
    side = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    met = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(words, "lang")
    # Products of counts may need more than 64 bits.
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = met.withColumns({"over": wide("f") * wide("n") * 1000, "under": wide("l") * wide("r")})
    best = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r", "n")).alias("best")
    return scored.groupBy("lang", "phrase", F.col("f").alias("a")).agg(best).select("lang", "phrase", "a", "best.*").drop("k")


def _replaced(candidates: DataFrame) -> DataFrame:
    """Candidates that a longer one holds and nearly always brings along."""
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda k: F.transform(
                F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: F.array_join(F.slice("words", i, k), " ")
            ),
        )
    )
    within = (
        candidates.where("size > 2")
        .withColumn("words", F.split("phrase", " "))
        .select("lang", F.explode(inner).alias("phrase"), F.col("f").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    return candidates.join(within, ["lang", "phrase"]).where(F.col("longer") * 100 >= F.col("f") * REPLACING_SHARE).select("lang", "phrase")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best 2000 phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{root}/documents.parquet"))
