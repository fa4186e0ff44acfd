"""Fill-in-the-middle texts against a plain version that cuts strings."""

import hashlib
import re

import zstandard
from pyspark.sql import functions as F

from changelake.llm.fill_in_middle import cut_into_frames, fill_in_middle, infilling_documents, output_text, restore_text

# Made-up texts: line breaks of all kinds, markers within a text, a very long line and many lines.
TEXTS = [
    None, "", "\n", "one line", "a\nb\n", "a\r\nb\x0bc\n\n\nd", "has <P> inside\nb", "<\nP>\n<S\n>", "é€\n" * 60_000,
    "x" * 300_000 + "\ny", "same\nrows\n", "same\nrows\n",
]


def plain_version(key, text):
    """Form, number of lines, lengths and output by cutting a list of lines."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows_of(texts):
    return [(i * 37, t) for i, t in enumerate(texts)]


def test_output_matches_plain_version_and_comes_back(spark):
    docs = spark.createDataFrame(rows_of(TEXTS * 4), "doc_id long, text string").withColumn("form", F.lit("clashes"))
    made = fill_in_middle(docs).withColumn("output", output_text("frames"))
    forms = set()
    for row in made.collect():
        output = bytes(row["output"]).decode()
        found = (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], output)
        assert found == plain_version(row["doc_id"], row["text"])
        assert restore_text(output, row["form"]) == (row["text"] or "")
        stream = zstandard.ZstdDecompressor().decompressobj(read_across_frames=True)
        assert stream.decompress(b"".join(bytes(f["data"]) for f in row["frames"])) == output.encode()
        forms.add(row["form"])
    assert forms == {"plain", "psm", "spm"}


def test_frames_end_at_line_breaks():
    text = b"abc\n" * 100 + b"tail"
    parts = list(cut_into_frames(text, size=10))
    assert b"".join(parts) == text and all(len(p) == 12 for p in parts[:-1])


def test_digests_of_a_folder(spark, tmp_path):
    docs = spark.createDataFrame([*rows_of(TEXTS)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row in infilling_documents(spark, str(tmp_path)).collect():
        text = TEXTS[row["doc_id"] // 37]
        output = plain_version(row["doc_id"], text)[-1]
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_share_of_rearranged_texts_and_empty_table(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    plain = fill_in_middle(docs, share=25).where("form = 'plain'").count()
    assert 250 < plain < 350
    assert fill_in_middle(docs.limit(0)).count() == 0
