"""Byte-level BPE encoding and decoding of a text column with a local rank file.

``encode_texts`` adds the token ids of each text, ``decode_tokens`` turns ids back into raw bytes.
The rank file is read on the driver and its content travels with the job, so executors need no copy.

Defined results: a null or empty text has no tokens; rows that repeat are encoded alike; texts of
any length are encoded whole. Ids outside the vocabulary raise ``KeyError`` on decoding.
"""

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts beyond this many characters are cut before encoding, where no match of the pattern can span.
CHUNK_CHARS = 1 << 16
BATCH_ROWS = 128
# The Unicode property White_Space, which is what \s means to the pattern.
_SPACE = "\t-\r \x85\xa0  -     　"
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG_SPACE = re.compile(f"[{_SPACE}]{{{CHUNK_CHARS},}}")


def read_rank_file(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file, through Spark's file systems or a plain local path."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


class Codec:
    """A tiktoken encoding of a rank file, safe for texts of any length."""

    _built: dict = {}

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.encoding = tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.names = {rank: str(rank) for rank in ranks.values()}

    @classmethod
    def of(cls, content: bytes) -> "Codec":
        """The codec of a rank file, built once in each Python worker."""
        if content not in cls._built:
            cls._built[content] = cls(content)
        return cls._built[content]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        # The pattern takes a run of white space but for its last character, unless the text ends there. The
        # regular expression engine cannot backtrack over very long runs, so those are taken here.
        for run in _LONG_SPACE.finditer(text) if len(text) > CHUNK_CHARS else ():
            end = run.end() - (run.end() < len(text))
            ids += self._encode_chunks(text[at : run.start()])
            ids += self.encoding._encode_single_piece(text[run.start() : end])
            at = end
        return ids + self._encode_chunks(text[at:])

    def _encode_chunks(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        while at < len(text):
            cut = _BOUNDARY.search(text, at + CHUNK_CHARS)
            end = cut.start() if cut else len(text)
            ids += self.encoding.encode_ordinary(text[at:end])
            at = end
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)


def _add_column(docs: DataFrame, source: str, to: str, kind: T.DataType, arrow: pa.DataType, make: Callable) -> DataFrame:
    """Add a column computed from another a few rows at a time, so that batches in memory stay small."""
    names = docs.columns
    at, kept = names.index(source), [i for i, name in enumerate(names) if name != to]
    schema = T.StructType([docs.schema[i] for i in kept]).add(to, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                new = pa.array([make(value) for value in part.column(at)], arrow)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), new], names=schema.names)

    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", to: str = "tokens") -> DataFrame:
    """Add the token ids of each text as an array column (replacing one of that name)."""
    content = docs.sparkSession.sparkContext.broadcast(read_rank_file(docs.sparkSession, rank_file))

    def encode(value: pa.Scalar) -> np.ndarray:
        return np.array(Codec.of(content.value).encode(value.as_py() or ""), np.int32)

    return _add_column(docs, text, to, T.ArrayType(T.IntegerType()), pa.list_(pa.int32()), encode)


def decode_tokens(docs: DataFrame, rank_file: str, tokens: str = "tokens", to: str = "decoded") -> DataFrame:
    """Add the raw bytes that an array column of token ids stands for; null ids give no bytes."""
    content = docs.sparkSession.sparkContext.broadcast(read_rank_file(docs.sparkSession, rank_file))

    def decode(ids: pa.Scalar) -> bytes:
        return Codec.of(content.value).decode(ids.values.to_pylist()) if ids.is_valid else b""

    return _add_column(docs, tokens, to, T.BinaryType(), pa.binary(), decode)


def token_digests(docs: DataFrame, rank_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode and decode every text and return digests of both, without keeping ids or bytes.

    Columns: the key, ``n_tokens``, ``ids_sha256`` (decimal ids joined by a space) and
    ``decoded_sha256`` (the decoded bytes).
    """
    content = docs.sparkSession.sparkContext.broadcast(read_rank_file(docs.sparkSession, rank_file))
    chosen = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").alias("text"))
    kind = chosen.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(content.value)
        name = codec.names.__getitem__
        for batch in batches:
            counts, ids_hex, bytes_hex = [], [], []
            for value in batch.column(1):
                ids = codec.encode(value.as_py() or "")
                counts.append(len(ids))
                ids_hex.append(hashlib.sha256(" ".join(map(name, ids)).encode()).hexdigest())
                bytes_hex.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hex), pa.array(bytes_hex)],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return chosen.mapInArrow(
        digest, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document, with the vocabulary in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
