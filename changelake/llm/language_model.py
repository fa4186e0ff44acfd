"""Text probabilities under a hierarchical Pitman-Yor model of words and the word before them.

Every word is a context with a restaurant of its own, which seats the words that follow it; the end of a
text is the context of first words. All restaurants share one parent, the restaurant of single words. Its
customers are the tables that its children open, and its base is uniform over the words of the training
texts and one unknown word. Seating follows the Chinese restaurant process and is sampled by Gibbs sweeps,
first to fill the parent and then, given the parent, for scoring; a text's probability uses the average of
the samples' predictive probabilities.

Tokens travel to their contexts in packed groups, each of about ``GROUP`` tokens of whole restaurants. The
restaurant of a very frequent word is dealt to several groups by the words that it serves; each takes the
number of tables in the others to be like its own. The ``HEAD_WORDS`` most frequent words, a fixed number,
travel as short numbers with their counts; rarer words meet theirs in a join, and only where they are
seated does the parent count with an average rare word.

Tokens are the words ``[^\\x20\\x09-\\x0D]+`` with A-Z lowered, and one end of text.

Defined results: null and empty texts are a lone end; without training texts every token has
probability one; repeated rows are scored each on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from changelake.llm.repeats import stored, whole_nodes
from changelake.llm.text_arrays import HashTable, Words, mix, text_bytes, text_slices
from changelake.llm.toxicity import held_out

HEAD_WORDS = 1 << 18
SLICE = 1 << 22
GROUP = 1 << 21
# Stands for the end of a text where words are told apart by their hashes.
END = np.uint64(1)
STARTS, SWEEPS, BURN_IN, STEPS = 4, 6, 2, 2
# Seating relies on a discount of one half.
DISCOUNT, STRENGTH = 0.5, 1.0


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a text column, and the row of each."""
    words = Words(*text_bytes(column))
    ends = words.rows[1:]
    return np.insert(words.hashes(fold_case=True), ends, END), np.insert(words.row_of(), ends, np.arange(len(ends)))


def log_factorial(n: np.ndarray) -> np.ndarray:
    """Natural logarithm of n!, by Stirling's series; within 0.001 from n = 0 on."""
    x = n + 1.0
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)


def likeliest(customers: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """The likeliest number of tables of each dish."""
    half = customers - 0.5 + 2 * pull
    return np.clip(np.ceil(half - np.sqrt(half**2 - 4 * pull * customers)), 1, customers)


def seat(tables: np.ndarray, customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample anew at how many tables the customers of each dish sit, starting from ``tables``.

    ``pull`` is the weight of one more table. Summed over all ways to seat the customers, t tables have the
    weight pull^t times a generalised Stirling number, which for a discount of one half is a ratio of
    factorials. So whole dishes move at once, by Metropolis steps about as wide as their distribution.
    """
    weight = lambda t: (
        t * np.log(4 * pull) + log_factorial(2 * customers - t - 1) - log_factorial(t - 1) - log_factorial(customers - t)
    )
    now = weight(tables)
    width = np.sqrt(np.maximum(tables * (1 - tables / customers), 1))
    for _ in range(STEPS):
        step = np.ceil(np.abs(rng.standard_normal(len(tables))) * width) * rng.choice([-1, 1], len(tables))
        wanted = tables + step
        inside = (wanted >= 1) & (wanted <= customers)
        wanted = np.where(inside, wanted, tables)
        then = weight(wanted)
        moves = inside & (np.log(rng.random(len(tables)) + 1e-300) < then - now)
        tables, now = np.where(moves, wanted, tables), np.where(moves, then, now)
    return tables


def pack(numbers: np.ndarray) -> bytes:
    """Compress numbers below 2^32, bytes of equal weight side by side."""
    return pa.compress(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * size, "zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


class Parent:
    """The most frequent words with their counts, and the probability of each in the parent restaurant.

    A word is named by its rank among them, or by its hash if it is rarer. ``chances`` ends with an
    average rarer word.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, times: np.ndarray, chances: np.ndarray, group: int):
        self.words, self.counts, self.chances = words, counts, chances
        self.table = HashTable(words)
        # No context fills more than a quarter of a group.
        self.parts = np.append(-(-4 * times // group), 1).astype(np.uint64)

    def rank(self, words: np.ndarray) -> np.ndarray:
        ranks = np.full(len(words), len(self.words))
        at, which = self.table.find(words)
        ranks[at] = which
        return ranks

    def names(self, packed: bytes, rarer: bytes, size: int) -> np.ndarray:
        names = unpack(packed, size).astype(np.uint64)
        names[names == len(self.words)] = np.frombuffer(rarer, np.uint64)
        return names


class Restaurants:
    """Seats the words that follow each context; ``weights`` says how often each pair was learned."""

    def __init__(self, context: np.ndarray, word: np.ndarray, weights: np.ndarray, parent: Parent):
        _, first, self.cell = np.unique(mix(mix(context) + word), return_index=True, return_inverse=True)
        rooms, room = np.unique(context[first], return_inverse=True)
        self.words = word[first]
        dish = np.minimum(self.words, len(parent.words)).astype(np.int64)
        customers = np.bincount(self.cell, weights, len(first))
        total = np.bincount(room, customers)
        head = np.flatnonzero(rooms < len(parent.words))
        total[head] = parent.counts[rooms[head].astype(np.int64)]
        parts = parent.parts[np.minimum(rooms, len(parent.words)).astype(np.int64)].astype(float)
        # Seeded by the restaurants, so that a task that runs again samples alike.
        rng = np.random.default_rng(int(rooms[0]))
        self.tables = (customers > 0).astype(float)
        mean = np.zeros(len(first))
        # A lone customer sits at a table of its own.
        free = np.flatnonzero(customers > 1)
        chance, crowd = parent.chances[dish[free]], customers[free]
        for _ in range(STARTS):
            pull = (STRENGTH + DISCOUNT * parts * np.bincount(room, self.tables))[room[free]] * chance
            self.tables[free] = likeliest(crowd, pull)
        for sweep in range(SWEEPS):
            # Given this draw for its restaurant, the dishes are seated independently of each other.
            drawn = rng.gamma(STRENGTH / DISCOUNT + parts * np.bincount(room, self.tables))
            pull = np.maximum(DISCOUNT * drawn[room[free]] * chance, 1e-12)
            self.tables[free] = seat(self.tables[free], crowd, pull, rng)
            mean += self.tables * (sweep >= BURN_IN) / (SWEEPS - BURN_IN)
        # A word's probability is its own share plus the parent's probability times what is left to it.
        self.own = (customers - DISCOUNT * mean) / (STRENGTH + total[room])
        self.left = ((STRENGTH + DISCOUNT * parts * np.bincount(room, mean)) / (STRENGTH + total))[room]


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a hash), ``c`` and ``times``: how often it occurs in training texts and in all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE):
            words, row = tokens(part.column("text"))
            learned = part.column("training").to_numpy(zero_copy_only=False)[row]
            words, at, times = np.unique(words, return_inverse=True, return_counts=True)
            c = np.bincount(at, learned, len(words)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "c": c, "times": times})

    counts = texts.select("text", "training").mapInArrow(count, "word bigint, c bigint, times bigint")
    return counts.groupBy("word").agg(F.sum("c").alias("c"), F.sum("times").alias("times"))


GROUPED = "node bigint, first bigint, size int, context binary, word binary, number binary, rare_contexts binary, rare_words binary, texts binary"


def deal(part: pa.RecordBatch, parent: Parent, groups: int, first: int | None = None, sums: Callable | None = None) -> pa.RecordBatch:
    """Pack the tokens of some texts by the group of their context.

    To learn, only different pairs of training texts are packed, and the number beside each is how often it
    occurs. With ``first``, the number of the first text, all tokens are packed, and the number beside each is
    twice its row, plus one in training texts; what ``sums`` makes of the texts goes along with the first group.
    """
    words, row = tokens(part.column("text"))
    ranks = parent.rank(words)
    before = np.arange(len(words)) - 1
    # The last token of the texts is an end, like what comes before each text.
    before[np.searchsorted(row, np.arange(part.num_rows))] = len(words) - 1
    learned = part.column("training").to_numpy(zero_copy_only=False)[row]
    if first is None:
        at = np.flatnonzero(learned)
        _, one, number = np.unique(mix(mix(words[before[at]]) + words[at]), return_index=True, return_counts=True)
        at = at[one]
    else:
        at, number = np.arange(len(words)), row * 2 + learned
    context = before[at]
    node = mix(words[context] + words[at] % parent.parts[ranks[context]]) % np.uint64(groups)
    order = np.argsort(node, kind="stable")
    nodes, starts = np.unique(node[order], return_index=True)
    packed = []
    for group, own in zip(nodes.tolist(), np.split(order, starts[1:]) if len(nodes) else [], strict=True):
        u, w = context[own], at[own]
        rarer = [words[x[ranks[x] == len(parent.words)]].tobytes() for x in (u, w)]
        along = sums(ranks, row) if sums and not packed else None
        packed.append((group, first, len(own), pack(ranks[u]), pack(ranks[w]), pack(number[own]), *rarer, along))
    columns = zip(*packed, strict=True) if packed else [[]] * 9
    kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 6]
    names = [field.split()[0] for field in GROUPED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def groups_of(batches: Iterator[pa.RecordBatch], parent: Parent) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Of each whole group, what goes along with it, and its contexts, words, numbers and first rows."""
    for table in whole_nodes(batches, least_rows=1):
        nodes = table.column("node").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(nodes)) + 1).tolist(), len(nodes)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            rows = table.slice(a, b - a).to_pylist()
            found = []
            for r in rows:
                size = r["size"]
                context, word = (parent.names(r[k], r[f"rare_{k}s"], size) for k in ("context", "word"))
                found.append((context, word, unpack(r["number"], size).astype(np.int64), np.full(size, r["first"] or 0)))
            yield [r["texts"] for r in rows if r["texts"]], [np.concatenate(column) for column in zip(*found, strict=True)]


def fill_parent(texts: DataFrame, shared, groups: int) -> DataFrame:
    """``word`` and ``tables``: how many tables serve it in all restaurants of the training texts."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE):
            yield deal(part, shared.value, groups)

    def open_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = shared.value
        for _, (context, word, times, _) in groups_of(batches, parent):
            seated = Restaurants(context, word, times, parent)
            words, at = np.unique(seated.words, return_inverse=True)
            head = np.flatnonzero(words < len(parent.words))
            words[head] = parent.words[words[head].astype(np.int64)]
            tables = np.bincount(at, seated.tables).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "tables": tables})

    sent = texts.where("training").select("text", "training").mapInArrow(send, GROUPED)
    opened = sent.repartition("node").sortWithinPartitions("node").mapInArrow(open_tables, "word bigint, tables bigint")
    return opened.groupBy("word").agg(F.sum("tables").alias("tables"))


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", group: int = GROUP) -> DataFrame:
    """Score all texts by a model of those for which ``training`` is true.

    Columns: ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies) and ``score`` (by the model).
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    )
    counts = stored(count_words(texts), "word-counts")
    nothing = F.lit(0)
    n, v, size = counts.agg(F.coalesce(F.sum("c"), nothing), F.count_if(F.col("c") > 0), F.coalesce(F.sum("times"), nothing)).first()
    groups = size // group + 1

    def share(words: DataFrame, customers: str) -> tuple[Broadcast, Column]:
        """The parent with one table for each word, its share of the uniform base being tiny."""
        total = words.agg(F.coalesce(F.sum(customers), nothing)).first()[0]
        unknown = (STRENGTH + DISCOUNT * v) / (STRENGTH + total) / (v + 1)
        top = words.orderBy(F.desc("times"), "word").limit(HEAD_WORDS).select("word", "c", "times", customers).toArrow()
        hashes, c, times, seated = (column.to_numpy() for column in top.columns)
        chances = np.maximum(seated - DISCOUNT, 0) / (STRENGTH + total) + unknown
        rarer = max(1 - chances.sum(), 0) / max(v - np.count_nonzero(c), 1)
        parent = Parent(hashes.view(np.uint64), c, times, np.append(chances, max(rarer, unknown)), group)
        return spark.sparkContext.broadcast(parent), F.greatest(F.col(customers) - DISCOUNT, F.lit(0.0)) / (STRENGTH + total) + unknown

    opened = fill_parent(texts, share(counts, "c")[0], groups)
    words = stored(counts.join(opened, "word", "left").withColumn("tables", F.coalesce("tables", nothing)), "word-tables")
    shared, chance = share(words, "tables")
    out = StructType(
        [
            StructField("row", LongType()), texts.schema["key"], StructField("n_tokens", LongType()), StructField("n_known", LongType()),
            *(StructField(name, DoubleType()) for name in ("base_score", "score")),
            StructField("word", LongType()), *(StructField(name, DoubleType()) for name in ("own", "left")),
        ]
    )
    fields = to_arrow_schema(out)

    def rows_of(**columns) -> pa.RecordBatch:
        size = len(columns["row"])
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in fields], schema=fields
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, first = shared.value, TaskContext.get().partitionId() << 40
        base = np.log10((parent.counts + 1) / (n + v + 1))
        for part in text_slices(batches, limit=SLICE):

            def sums(ranks: np.ndarray, row: np.ndarray) -> bytes:
                """A row for each text, with the sums over its frequent words."""
                head = np.flatnonzero(ranks < len(parent.words))
                add = lambda values: np.bincount(row[head], values[ranks[head]], part.num_rows)
                size = np.bincount(row, minlength=part.num_rows)
                numbers = first + np.arange(part.num_rows)
                known = add(parent.counts > 0).astype(np.int64)
                own = rows_of(
                    row=numbers, key=part.column("key"), n_tokens=size, n_known=known, base_score=add(base),
                    word=mix(numbers.view(np.uint64)).view(np.int64),
                )
                return own.serialize().to_pybytes()

            yield deal(part, parent, groups, first, sums)
            first += part.num_rows

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows to add up by text; those of rarer words still lack the parent's share."""
        parent = shared.value
        for along, (context, word, number, first) in groups_of(batches, parent):
            yield from (pa.ipc.read_record_batch(own, fields) for own in along)
            seated = Restaurants(context, word, number & 1, parent)
            own, left, row = seated.own[seated.cell], seated.left[seated.cell], first + (number >> 1)
            head = word < len(parent.words)
            gains = np.log10(own[head] + left[head] * parent.chances[word[head].astype(np.int64)])
            rows, at = np.unique(row[head], return_inverse=True)
            yield rows_of(row=rows, score=np.bincount(at, gains, len(rows)), word=mix(rows.view(np.uint64)).view(np.int64))
            yield rows_of(row=row[~head], word=word[~head].view(np.int64), own=own[~head], left=left[~head])

    followed = texts.mapInArrow(send, GROUPED).repartition("node").sortWithinPartitions("node").mapInArrow(follow, out)
    # Rows that are not of a rarer word carry a hash of their own, which spreads them and meets no word.
    c = F.coalesce("c", nothing)
    rare = lambda value, other: F.when(F.col("own").isNotNull(), value).otherwise(F.col(other))
    met = followed.join(words.withColumn("chance", chance).select("word", "c", "chance"), "word", "left").select(
        "row", "key", "n_tokens", rare((c > 0).cast("long"), "n_known").alias("n_known"),
        rare(F.log10((c + 1) / F.lit(float(n + v + 1))), "base_score").alias("base_score"),
        rare(F.log10(F.col("own") + F.col("left") * F.col("chance")), "score").alias("score"),
    )
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")]
    whole = met.groupBy("row").agg(F.max("key").alias(key), *sums)
    numbers = {"train_tokens": F.lit(n).cast("long"), "base_score": F.coalesce("base_score", F.lit(0.0)), "score": F.coalesce("score", F.lit(0.0))}
    return whole.withColumns(numbers).select(key, "n_tokens", "n_known", *numbers)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scores = score_texts(docs, ~held_out("doc_id", 7, 2))
    return scores.select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), *scores.columns[1:])
