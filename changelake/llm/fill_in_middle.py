"""Fill-in-the-middle training texts, cut at line ends and kept as seekable compressed frames.

A text is stored as zstandard frames that each decompress on their own, with the number of lines and
characters before each one. Moving the middle of a text to its end then needs only the frames that hold a
cut: they are opened and split, all others are taken over as they are. What comes out is again a row of
frames, whose bytes one after the other are a valid zstandard file, so that digests and restoring stream
through a text frame by frame, whatever its size.

Where a text is cut, and in which order its parts go, follows from a hash of its key alone, so a job that
runs again gives the same rows.

Defined results: units are lines with their line break, over code points; null and empty texts, and texts
that hold one of the markers, stay as they are (``plain``); a null key counts as an empty one; repeated
rows come out alike; columns besides the new ones stay, but for those of the same names.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FRAME_BYTES = 1 << 16
_LINE_END = re.compile(rb"\n")

_FRAME = "units: bigint, chars: bigint, data: binary"
FRAMES = f"struct<units: bigint, chars: bigint, marked: boolean, frames: array<struct<{_FRAME}>>>"
ARRANGED = (
    "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, "
    f"frames: array<struct<{_FRAME}>>>"
)
DIGESTS = (
    "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, "
    "output_sha256: string, restored_sha256: string>"
)
_ARROW_FRAMES = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
_ARROW_ARRANGED = pa.struct(
    [
        ("n", pa.int64()),
        ("form", pa.string()),
        ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
        ("frames", _ARROW_FRAMES),
    ]
)


def count_chars(text: bytes) -> int:
    """Code points of UTF-8 bytes."""
    return len(text.decode())


def count_units(text: bytes) -> int:
    """Lines of a text, the last of which may lack its line break."""
    return text.count(b"\n") + (not text.endswith(b"\n") and len(text) > 0)


class FrameWriter:
    """Collects independent frames, each with the units and characters that stand before it."""

    def __init__(self):
        self.frames: list[dict] = []
        self.units = self.chars = 0
        self.pack = zstandard.ZstdCompressor(level=1).compress

    def add(self, text: bytes) -> None:
        if text:
            self.take(self.pack(text), count_units(text), count_chars(text))

    def take(self, data: bytes, units: int, chars: int) -> None:
        """Append a frame that is compressed already."""
        self.frames.append({"units": self.units, "chars": self.chars, "data": data})
        self.units, self.chars = self.units + units, self.chars + chars


def cut_into_frames(text: bytes, size: int = FRAME_BYTES) -> Iterator[bytes]:
    """Pieces of whole lines, of at least ``size`` bytes but for the last."""
    at = 0
    while at < len(text):
        end = _LINE_END.search(text, at + size - 1)
        end = end.end() if end else len(text)
        yield text[at:end]
        at = end


def text_frames(texts: pa.Array) -> pa.Array:
    """A text as frames, its number of units and characters, and whether it holds a marker."""
    out = []
    for text in texts.cast(pa.binary()):
        text, frames = text.as_py() or b"", FrameWriter()
        for part in cut_into_frames(text):
            frames.add(part)
        marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
        out.append({"units": frames.units, "chars": frames.chars, "marked": marked, "frames": frames.frames})
    kind = pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("marked", pa.bool_()), ("frames", _ARROW_FRAMES)])
    return pa.array(out, kind)


def read_frame(frame: dict) -> bytes:
    return zstandard.ZstdDecompressor().decompress(frame["data"])


def split_frames(stored: dict, cuts: list[int]) -> list[list[tuple]]:
    """The frames of a text, dealt to the parts between ``cuts`` (numbers of units, ascending).

    Only frames with a cut inside are opened. Each entry is what ``FrameWriter.take`` needs.
    """
    frames = stored["frames"]
    ends = [*((f["units"], f["chars"]) for f in frames[1:]), (stored["units"], stored["chars"])]
    parts: list[list[tuple]] = [[] for _ in range(len(cuts) + 1)]
    for frame, (last_unit, last_char) in zip(frames, ends, strict=True):
        inside = [c for c in cuts if frame["units"] < c < last_unit]
        part = sum(c <= frame["units"] for c in cuts)
        if not inside:
            parts[part].append((frame["data"], last_unit - frame["units"], last_char - frame["chars"]))
            continue
        text, writer, begin = read_frame(frame), FrameWriter(), 0
        breaks = [m.end() for m in _LINE_END.finditer(text)]
        for cut in [*inside, None]:
            end = len(text) if cut is None else breaks[cut - frame["units"] - 1]
            piece = text[begin:end]
            if piece:
                parts[part].append((writer.pack(piece), count_units(piece), count_chars(piece)))
            part, begin = part + 1, end
    return parts


def arrange(stored: dict, hashes: list[int], share: int, suffix_first: int) -> dict:
    """Move the middle of one text to its end; see ``fill_in_middle`` for the parameters."""
    n = stored["units"]
    if not n or stored["marked"] or hashes[2] % 100 >= share:
        return {"n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "frames": stored["frames"]}
    prefix, middle, suffix = split_frames(stored, sorted(h % (n + 1) for h in hashes[:2]))
    form = "spm" if hashes[3] % 100 < suffix_first else "psm"
    first = [(SUFFIX, suffix), (PREFIX, prefix)] if form == "spm" else [(PREFIX, prefix), (SUFFIX, suffix)]
    out = FrameWriter()
    for mark, part in [*first, (MIDDLE, middle)]:
        out.add(mark)
        for frame in part:
            out.take(*frame)
    chars = lambda part: sum(f[2] for f in part)
    return {"n": n, "form": form, "prefix_chars": chars(prefix), "middle_chars": chars(middle), "frames": out.frames}


def restore(frames: list[dict], form: str) -> Iterator[bytes]:
    """The original text, piece by piece, from the frames of a rearranged one.

    A marker is a frame of its own, and no text that was rearranged holds one.
    """
    if form == "plain":
        yield from map(read_frame, frames)
        return
    marks = [i for i, f in enumerate(frames) if len(f["data"]) < 32 and read_frame(f) in (PREFIX, SUFFIX, MIDDLE)]
    parts = {
        read_frame(frames[a]): frames[a + 1 : b] for a, b in zip(marks, [*marks[1:], len(frames)], strict=True)
    }
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from map(read_frame, parts[mark])


def restore_text(output: str, form: str) -> str:
    """The original text from the plain text of a rearranged one."""
    if form == "plain":
        return output
    head, middle = output.split(MIDDLE.decode())
    first, second = (SUFFIX, PREFIX) if form == "spm" else (PREFIX, SUFFIX)
    one, other = head.removeprefix(first.decode()).split(second.decode())
    return other + middle + one if form == "spm" else one + middle + other


def key_hashes(key: Column, seed: int) -> Column:
    """Four numbers of 32 bits from the seed and a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)))


def rearranged(key: Column, text: Column, seed: int, share: int, suffix_first: int) -> Column:
    def move(stored: pa.Array, hashes: pa.Array) -> pa.Array:
        rows = zip(stored, hashes, strict=True)
        return pa.array([arrange(s.as_py(), h.as_py(), share, suffix_first) for s, h in rows], _ARROW_ARRANGED)

    frames = F.arrow_udf(text_frames, FRAMES)(F.coalesce(text, F.lit("")))
    return F.arrow_udf(move, ARRANGED)(frames, key_hashes(key, seed))


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 7,
    share: int = 100,
    suffix_first: int = 50,
) -> DataFrame:
    """Add the rearranged text of each row and how it was made.

    ``share`` percent of the texts are rearranged, and of those ``suffix_first`` percent as suffix, prefix,
    middle, the others as prefix, suffix, middle. New columns: ``n`` (lines), ``form`` (``plain``, ``psm``
    or ``spm``), ``prefix_chars``, ``middle_chars`` and ``frames``.
    """
    made = docs.withColumn("frames", rearranged(F.col(f"`{key}`"), F.col(f"`{text}`"), seed, share, suffix_first))
    fields = ["n", "form", "prefix_chars", "middle_chars", "frames"]
    return made.withColumns({name: F.col(f"frames.{name}") for name in fields})


def output_text(frames: str) -> Column:
    """The UTF-8 bytes that a column of frames holds."""

    def read(column: pa.Array) -> pa.Array:
        return pa.array([b"".join(map(read_frame, f.as_py())) for f in column], pa.binary())

    return F.arrow_udf(read, "binary")(F.col(frames))


def output_digests(made: pa.Array) -> pa.Array:
    """SHA-256 of rearranged texts and of what is restored from them, streamed frame by frame."""
    out = []
    for row in made:
        row, whole, restored = row.as_py(), hashlib.sha256(), hashlib.sha256()
        frames = row.pop("frames")
        for frame in frames:
            whole.update(read_frame(frame))
        for part in restore(frames, row["form"]):
            restored.update(part)
        out.append(row | {"output_sha256": whole.hexdigest(), "restored_sha256": restored.hexdigest()})
    kinds = [(f.name, f.type) for f in _ARROW_ARRANGED if f.name != "frames"]
    return pa.array(out, pa.struct([*kinds, ("output_sha256", pa.string()), ("restored_sha256", pa.string())]))


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    made = rearranged(F.col("doc_id"), F.col("text"), seed=7, share=100, suffix_first=50)
    return docs.select("doc_id", F.arrow_udf(output_digests, DIGESTS)(made).alias("made")).select("doc_id", "made.*")
