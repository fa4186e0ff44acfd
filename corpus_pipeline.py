"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, root)`` and returns the documents that go on to the next one, with
the same columns; the last returns token ids. ``run`` writes the result of every stage to the shared
work folder and reads it back, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.decontaminate import mark_contamination
from changelake.llm.near_duplicates import link_near_duplicates
from changelake.llm.repeats import stored
from changelake.llm.substring_dedup import drop_repeated_passages
from changelake.llm.tokenize import RANK_FILE, decode_tokens, encode_texts
from changelake.llm.toxicity import fit_toxicity, labelled_documents, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the nearest labelled examples call toxic."""
    model = fit_toxicity(labelled_documents(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near duplicates.

    Rows are told apart by a number of their own, so rows that share an id or have none are compared too.
    """
    # Stored, as the numbers could differ if they were given out again.
    numbered = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = link_near_duplicates(numbered, key="row").select("row", "group_id").join(numbered.select("row", "doc_id"), "row")
    groups = stored(groups, "document-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.groupBy("group_id").agg(F.min(order)["row"].alias("first"))
    surplus = groups.join(first, "group_id").where("row != first").select("row")
    return numbered.join(surplus, "row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that other documents repeat out of the texts; every document stays."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    cut = drop_repeated_passages(docs.select(others, "text"), key="others")
    cut = cut.select("others.*", F.col("kept").alias("text"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a benchmark item or an edited copy of one."""
    marked = mark_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return marked.where(F.size("contamination") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, and whether they decode to exactly its bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    # Stored in between, so that no task needs a Python process for each direction at once.
    encoded = stored(encode_texts(docs.select("doc_id", "text"), ranks), "encoded")
    tokens = decode_tokens(encoded, ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
