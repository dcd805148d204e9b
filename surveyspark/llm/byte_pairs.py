"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks, and decoding."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.batches import small_batches, worker_model
from surveyspark.session import save_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512


def read_ranks(path: str) -> bytes:
    """The content of a rank file (a token in base64 and its rank per line), to hand to the functions below."""
    with open(path, "rb") as f:
        return f.read()


def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def encode(
    docs: DataFrame,
    ranks: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """(`id_col`, tokens): each text's token ids as little-endian unsigned 32-bit integers.

    The ids are those of encoding the text in one go, without special tokens. Texts above
    `chunk_chars` are cut into chunks that overlap and are split into pre-tokens in parallel. Once
    two neighbours share a pre-token start in their overlap they agree from there on, so the text
    is stitched there and its pieces are encoded in parallel. A start after white space is no place to
    stitch, since the white space would split differently at the end of a piece. Where no start is
    left (say, in one word longer than the overlap) the text is encoded whole. A null text counts as empty and has no
    token. Repeated rows and ids are encoded row by row; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    texts = small_batches(docs).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    chunks = save_table(_cut(texts.where(is_long), chunk_chars, overlap_chars), "text-chunks")
    marks = save_table(_split_points(chunks, pattern, chunk_chars, overlap_chars), "split-points")

    in_order = Window.partitionBy("row").orderBy("chunk")
    meeting = F.array_min(F.array_intersect("starts", F.lag("ends").over(in_order)))
    pieces = marks.select("id", "row", "chunk", F.when(F.col("chunk") == 0, F.lit(0)).otherwise(meeting).alias("begin"))
    pieces = pieces.withColumn("end", F.lead("begin").over(in_order))
    lost = save_table(pieces.where("begin is null").select("id").distinct(), "unstitched")
    stitched = chunks.join(pieces.drop("id"), ["row", "chunk"]).join(lost, "id", "left_anti")
    begin, end = F.col("begin") - F.col("offset"), F.coalesce(F.col("end") - F.col("offset"), F.length("text"))
    parts = stitched.select("id", "row", "chunk", F.substring("text", begin + 1, end - begin).alias("text"))
    encoded = _encode_rows(parts, shared, pattern, "row bigint, chunk int, ")
    ordered = F.array_sort(F.collect_list(F.struct("chunk", F.hex("tokens").alias("tokens"))))
    tokens = F.unhex(F.array_join(F.transform(ordered, lambda piece: piece["tokens"]), ""))
    joined = encoded.groupBy("id", "row").agg(tokens.alias("tokens")).drop("row")
    whole = texts.where(~is_long)
    if not lost.isEmpty():
        whole = whole.unionAll(texts.where(is_long).join(lost, "id", "left_semi"))
    return _encode_rows(whole, shared, pattern).unionAll(joined).withColumnRenamed("id", id_col)


def _encode_rows(rows: DataFrame, ranks, pattern: str, between: str = "") -> DataFrame:
    def run(batches):
        encoding = worker_model(_encoding, ranks.value, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                tokens = [
                    encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
                    for text in part.column("text").to_pylist()
                ]
                kept = [part.column(i) for i in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(tokens, pa.binary())], names=[*part.schema.names[:-1], "tokens"]
                )

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {between}tokens binary")


def _cut(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Overlapping chunks of long texts. `row` tells apart rows that have the same id.

    It follows from the row's place in the table, so a repeated task numbers its rows alike.
    """

    def run(batches):
        row = (TaskContext.get().partitionId() << 40) - 1
        for batch in batches:
            for key, text in zip(batch.column("id"), batch.column("text")):
                text, row = text.as_py(), row + 1
                for chunk, at in enumerate(range(0, len(text), size)):
                    piece = text[at : at + size + overlap]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key.as_py()], batch.schema.field("id").type), pa.array([row]),
                         pa.array([chunk], pa.int32()), pa.array([at], pa.int32()), pa.array([piece])],
                        names=["id", "row", "chunk", "offset", "text"],
                    )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, row bigint, chunk int, offset int, text string").repartition(
        "row", "chunk"
    )


def _split_points(chunks: DataFrame, pattern: str, size: int, overlap: int) -> DataFrame:
    """Pre-token starts in the overlap at a chunk's beginning (starts) and at its end (ends)."""

    def run(batches):
        split = regex.compile(pattern)
        for batch in batches:
            starts, ends = [], []
            for at, text in zip(batch.column("offset").to_pylist(), batch.column("text").to_pylist()):
                found = (m.start() for m in split.finditer(text))
                found = np.fromiter((a for a in found if a and not text[a - 1].isspace()), np.int64)
                starts.append((found[found < overlap] + at).tolist())
                ends.append((found[found >= size] + at).tolist())
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "row", "chunk")), pa.array(starts, kind), pa.array(ends, kind)],
                names=["id", "row", "chunk", "starts", "ends"],
            )

    kind = chunks.schema["id"].dataType.simpleString()
    return chunks.mapInArrow(run, f"id {kind}, row bigint, chunk int, starts array<int>, ends array<int>")


def decode(encoded: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds `decoded`, the bytes that the ids in `tokens` stand for, to the rows of `encode`."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def run(batches):
        encoding = worker_model(_encoding, shared.value, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [
                    encoding.decode_bytes(np.frombuffer(t.as_py() or b"", "<u4").tolist()) for t in part.column("tokens")
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"]
                )

    return encoded.mapInArrow(run, f"{fields}, decoded binary")
