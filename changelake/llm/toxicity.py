"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

``fit_toxicity`` counts terms (words and beginnings of words) over the labelled examples and keeps those that
speak most for the label, each weighted by its rarity and its evidence. The examples become vectors of these
weights in an inverted index. It is cut into blocks that know the largest weight of each term, so that a
search can stop as soon as no block left can hold a nearer example: results equal those of comparing with
every example.

``score_toxicity`` gives each text the votes of its nearest examples, weighted by cosine, and the
examples themselves as evidence. Votes become probabilities by a curve that is fitted to examples whose
own vote is left out. Only the text is an input of a score.

Limits, which bound what is learned from and sent to each task: ``labelled_documents`` gives at most
``MAX_LABELS`` rows, a uniform choice by hash of the key; ``fit_toxicity`` keeps the ``max_terms`` terms with
most evidence and at most ``max_examples`` examples that hold one. Scoring covers every text whole.

Defined results: a null, empty or term-free text gets the share of toxic rows among labelled examples
without such terms; rows without text or label teach nothing; without any label all scores are 0;
examples at equal cosine rank by their position in the index; repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.repeats import stored
from changelake.llm.text_arrays import BARE_WORDS, SLICE_BYTES, HashTable, RangeHash, Words, byte_codes, mix
from changelake.llm.text_arrays import LOWER, text_bytes, text_slices

MAX_LABELS = 200_000
MAX_EXAMPLES = 1 << 13
MAX_TERMS = 1 << 12
BLOCK = 1 << 10
NEIGHBOURS = 15
TOXIC_SCORE = 0.7
# Log-likelihood ratio from which a term counts at all.
LEAST_EVIDENCE = 3.0
# How many times as often as usual the examples with a term must be toxic. Common words that lean a little
# to one side would make every text a neighbour of every other.
LEAST_LIFT = 2.0
# Weight of the base rate against the neighbours' cosines.
BASE_WEIGHT = 0.5
# Examples by which votes are turned into probabilities.
CURVE_EXAMPLES = 2000
# Beginnings of so many bytes are terms too: they catch endings that the labelled rows do not show.
STEM_BYTES = (4, 5, 6, 7, 8)
_STEM_SALT = np.uint64(0x5851F42D4C957F2D)


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a text column and the row of each."""
    data, offsets = text_bytes(column)
    words = Words(data, offsets, BARE_WORDS)
    rows = words.row_of()
    ranges = RangeHash(byte_codes(LOWER[data]))
    hashes, of = [mix(ranges.of(words.starts, words.ends))], [rows]
    for size in STEM_BYTES:
        long = np.flatnonzero(words.ends - words.starts >= size)
        hashes.append(mix(ranges.of(words.starts[long], words.starts[long] + size) ^ _STEM_SALT))
        of.append(rows[long])
    return np.concatenate(hashes), np.concatenate(of)


@dataclass
class ToxicityModel:
    terms: np.ndarray
    weights: np.ndarray
    example_rows: np.ndarray
    example_terms: np.ndarray
    example_weights: np.ndarray
    toxic: np.ndarray
    base_rate: float
    curve: tuple[float, float] | None = None
    cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        """Posting lists by block and term, and the largest weight of each term in each block."""
        self.table = HashTable(self.terms)
        blocks = -(-len(self.toxic) // BLOCK)
        of = self.example_rows // BLOCK
        order = np.lexsort((self.example_terms, of))
        self.post_terms, self.post_weights = self.example_terms[order], self.example_weights[order]
        self.post_rows = self.example_rows[order] % BLOCK
        lists = of[order] * np.int64(len(self.terms)) + self.post_terms
        self.bounds = np.searchsorted(lists, np.arange(blocks * len(self.terms) + 1))
        self.block_max = np.zeros((len(self.terms), blocks), np.float64)
        np.maximum.at(self.block_max, (self.example_terms, of), self.example_weights)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, but: int = -1) -> list[tuple[int, float]]:
        """The nearest examples (index, cosine above 0), nearest first; ``but`` leaves one out."""
        most = weights @ self.block_max[terms]
        found: list[tuple[float, int]] = []
        for block in np.argsort(-most, kind="stable").tolist():
            least = -found[-1][0] if len(found) == NEIGHBOURS else 1e-300
            if most[block] < least - 1e-12 or most[block] <= 0:
                break
            first = self.bounds[block * len(self.terms) + terms]
            sizes = self.bounds[block * len(self.terms) + terms + 1] - first
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            scores = np.bincount(self.post_rows[at], self.post_weights[at] * np.repeat(weights, sizes), BLOCK)
            if block == but // BLOCK:
                scores[but % BLOCK] = 0
            near = np.flatnonzero(scores >= least)
            near = near[np.argsort(-scores[near], kind="stable")[:NEIGHBOURS]]
            found = sorted(found + [(-scores[i], block * BLOCK + i) for i in near.tolist()])[:NEIGHBOURS]
        return [(i, min(1.0, float(-s))) for s, i in found]

    def votes(self, near: list[tuple[int, float]]) -> float:
        """The share of toxic examples among the nearest, weighted by cosine."""
        toxic = sum(s * self.toxic[i] for i, s in near) + BASE_WEIGHT * self.base_rate
        return float(toxic / (sum(s for _, s in near) + BASE_WEIGHT))

    def calibrate(self) -> None:
        """Fit the curve from votes to probabilities (logistic, with smoothed targets) to known examples."""
        n = len(self.toxic)
        chosen = np.arange(n) if n <= CURVE_EXAMPLES else np.random.default_rng(3).choice(n, CURVE_EXAMPLES, replace=False)
        bad = self.toxic[chosen].astype(float)
        if not 0 < bad.sum() < len(bad):
            return
        cuts = np.searchsorted(self.example_rows, np.arange(n + 1))
        own = [(self.example_terms[cuts[i] : cuts[i + 1]], self.example_weights[cuts[i] : cuts[i + 1]]) for i in chosen]
        votes = np.array([self.votes(self.nearest(t, w, but=i)) for (t, w), i in zip(own, chosen.tolist(), strict=True)])
        target = np.where(bad > 0, (bad.sum() + 1) / (bad.sum() + 2), 1 / (len(bad) - bad.sum() + 2))
        inputs, curve = np.stack([votes, np.ones(len(votes))], axis=1), np.zeros(2)
        for _ in range(50):
            chance = 1 / (1 + np.exp(-inputs @ curve))
            bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
            curve += np.linalg.solve(bend, inputs.T @ (target - chance) - 1e-3 * curve)
        self.curve = (float(curve[0]), float(curve[1]))

    def vectors(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit TF-IDF vectors of a text column as (row, term, weight), by row."""
        hashes, rows = term_hashes(column)
        at, term = self.table.find(hashes)
        pairs, counts = np.unique(rows[at] * np.int64(len(self.terms) or 1) + term, return_counts=True)
        row, term = np.divmod(pairs, len(self.terms) or 1)
        weight = (1 + np.log(counts)) * self.weights[term]
        norm = np.sqrt(np.bincount(row, weight**2, len(column)))
        return row, term, weight / norm[row]

    def score(self, column: pa.Array) -> list[dict]:
        none = {"score": self.base_rate, "evidence": []}
        out = [none] * len(column)
        rows, terms, weights = self.vectors(column)
        cuts = np.append(np.searchsorted(rows, np.unique(rows)), len(rows))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            key = terms[a:b].tobytes() + weights[a:b].tobytes()
            if key not in self.cache:
                if len(self.cache) > 1000:
                    self.cache.clear()
                near = self.nearest(terms[a:b], weights[a:b])
                score = self.votes(near)
                if self.curve is not None:
                    score = float(1 / (1 + np.exp(-self.curve[0] * score - self.curve[1])))
                self.cache[key] = {
                    "score": score,
                    "evidence": [{"example": i, "cosine": s, "toxic": int(self.toxic[i])} for i, s in near],
                }
            out[rows[a]] = self.cache[key]
        return out


def _term_counts(examples: DataFrame) -> DataFrame:
    """For each term, how many toxic and how many other examples hold it."""

    def count(batches):
        for part in text_slices(batches):
            hashes, rows = term_hashes(part.column("text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)
            order = np.lexsort((rows, hashes))
            hashes, rows = hashes[order], rows[order]
            first = np.ones(len(rows), bool)
            first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
            terms, of = np.unique(hashes[first], return_inverse=True)
            bad = np.bincount(of, toxic[rows[first]], len(terms)).astype(np.int64)
            all_ = np.bincount(of, minlength=len(terms)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "toxic": bad, "other": all_ - bad})

    parts = examples.mapInArrow(count, "term bigint, toxic bigint, other bigint")
    return parts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def fit_toxicity(
    labelled: DataFrame,
    text: str = "text",
    toxic: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn from rows with a text and a 0/1 label."""
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{toxic}`").cast("int").alias("toxic")).dropna()
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, other = n.get(1, 0), n.get(0, 0)
    part = lambda seen, of: F.when(seen > 0, seen * F.log(seen / (of / F.lit(float(bad + other or 1)) * F.col("both"))))
    ratio = sum(
        (F.coalesce(part(F.col(name), F.lit(float(of))), F.lit(0.0)) for name, of in (("toxic", bad), ("other", other))),
        F.lit(0.0),
    )
    told = (
        _term_counts(rows)
        .withColumn("both", F.col("toxic") + F.col("other"))
        .where(F.col("toxic") * float(bad + other) >= F.col("both") * float(bad) * LEAST_LIFT)
        .withColumn("evidence", 2 * ratio)
        .where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("both") > 1))
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    )
    terms = np.array([r["term"] for r in told], np.int64).view(np.uint64)
    rarity = np.log((1 + bad + other) / (1 + np.array([r["both"] for r in told], float)))
    weights = rarity * np.sqrt(np.array([r["evidence"] for r in told], float))
    none = np.zeros(0, np.int64)
    bare = ToxicityModel(terms, weights, none, none, np.zeros(0), np.zeros(0, np.int64), 0.0)

    @F.arrow_udf("struct<terms: array<int>, weights: array<double>>")
    def vector(column: pa.Array) -> pa.Array:
        out = []
        for batch in text_slices([pa.RecordBatch.from_arrays([column], ["text"])]):
            rows, at, weight = bare.vectors(batch.column(0))
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            out += [{"terms": at[a:b], "weights": weight[a:b]} for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.array(out, pa.struct([("terms", pa.list_(pa.int32())), ("weights", pa.list_(pa.float64()))]))

    # Stored, as Spark would run the function once more for a filter on what it returns.
    vectors = stored(rows.select(F.xxhash64("text").alias("place"), "toxic", vector("text").alias("v")), "toxicity-examples")
    telling = vectors.select("place", "toxic", "v.*").where(F.size("terms") > 0)
    seen = {r["toxic"]: r["count"] for r in telling.groupBy("toxic").count().collect()}
    held = telling.orderBy("place", "toxic").limit(max_examples).collect()
    # Examples of like terms share blocks, which keeps the blocks' bounds close.
    held.sort(key=lambda r: (max(zip(r["weights"], r["terms"], strict=True))[1], r["place"]))
    labels = np.array([r["toxic"] for r in held], np.int64)
    rest = bad + other - sum(seen.values())
    model = ToxicityModel(
        terms,
        weights,
        np.repeat(np.arange(len(held)), [len(r["terms"]) for r in held]),
        np.array([t for r in held for t in r["terms"]], np.int64),
        np.array([w for r in held for w in r["weights"]], float),
        labels,
        float((bad - seen.get(1, 0)) / rest) if rest else 0.0,
    )
    model.calibrate()
    # The index has all that a search needs; what it was made from need not travel to the tasks.
    model.example_rows = model.example_terms = model.example_weights = none
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.7) and ``evidence``, replacing columns of those names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct(
        [
            ("score", pa.float64()),
            ("evidence", pa.list_(pa.struct([("example", pa.int32()), ("cosine", pa.float64()), ("toxic", pa.int32())]))),
        ]
    )

    @F.arrow_udf("struct<score: double, evidence: array<struct<example: int, cosine: double, toxic: int>>>")
    def judge(column: pa.Array) -> pa.Array:
        slices = text_slices([pa.RecordBatch.from_arrays([column], ["text"])], limit=SLICE_BYTES)
        return pa.array([row for part in slices for row in shared.value.score(part.column(0))], kind)

    judged = docs.withColumn("evidence", judge(F.col(f"`{text}`")))
    return judged.withColumns(
        {
            "score": F.col("evidence.score"),
            "predicted": (F.col("evidence.score") >= TOXIC_SCORE).cast("int"),
            "evidence": F.col("evidence.evidence"),
        }
    )


def held_out(key: str, parts: int, part: int):
    """Whether a row is kept from learning: the CRC-32 of its key as text leaves ``part``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of the rows that the toxicity model may learn from, ``MAX_LABELS`` at most."""
    marks = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic").where(~held_out("doc_id", 3, 1))
    # Few enough to travel to the texts, which then stay where they are.
    chosen = stored(marks.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_LABELS), "toxicity-labels")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a third of the labelled ones is held out of learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_toxicity(labelled_documents(docs, spark.read.parquet(f"{root}/labels.parquet")))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted", "evidence")
