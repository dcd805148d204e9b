"""Lines that many documents repeat: two Bloom filters find suspects, exact counts confirm them.

Only 8-byte hashes of all lines move between tasks. The tasks that own a range of hashes keep a
filter of those seen once and one of those seen twice; the latter, which is small, goes back to the
texts, and only lines that it suspects are compared as text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.batches import small_batches
from surveyspark.session import save_table

BLANK = " \t\n\v\f\r"
SEGMENT_LINES = 1 << 18
SEGMENT_SLOTS = 4 * SEGMENT_LINES
FILTER_BYTES = 128 << 20
_PENDING = 1 << 20  # hashes or keys that a task gathers before it passes them on


def line_keys(text: str) -> list[str]:
    """What makes lines equal: their characters without ASCII white space at both ends, A-Z lower-cased."""
    return [line.strip(BLANK) for line in text.encode().lower().decode().split("\n")]


def drop_repeated_lines(
    docs: DataFrame,
    least_docs: int = 10,
    least_chars: int = 1,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """One row per row of `docs`: `id_col`, text, n_lines, n_dropped.

    A line is dropped from every text when its key (see `line_keys`) has at least `least_chars`
    characters and occurs in at least `least_docs` rows; the others stay in order, joined by
    line feeds. With `keep_first`, the occurrence with the smallest id, and there the
    smallest line number, stays as well (in every row that has this id). Null and empty texts are one empty line. Every row counts
    as a document, also one that repeats an id or a text. Other columns are ignored; an
    empty table gives an empty result.

    The filter that goes to all tasks takes about a byte per distinct repeated line, and never
    more than `filter_bytes`. Beyond that it suspects more lines, up to all of them, which
    costs time but changes no result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = small_batches(rows)
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = rows.agg(F.sum(breaks + 1)).first()[0] or 0
    segments = -(-lines // SEGMENT_LINES) or 1
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_filter(rows, segments, least_chars, filter_bytes))

    suspects = save_table(_suspects(rows, shared, least_chars), "suspected-lines")
    first = F.min(F.struct("id", F.element_at("places", 1).alias("place"))).alias("first")
    repeated = suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), first).where(F.col("n") >= least_docs)
    if keep_first:
        stays = F.col("id").eqNullSafe(F.col("first.id"))
        places = F.when(stays, F.filter("places", lambda p: p != F.col("first.place"))).otherwise(F.col("places"))
    else:
        places = F.col("places")
    marked = suspects.join(repeated, "key").select("id", "digest", F.explode(places).alias("place"))
    marked = marked.groupBy("id", "digest").agg(F.collect_set("place").alias("places"))
    marked = save_table(marked, "repeated-lines").withColumnsRenamed({"id": "of", "digest": "of_digest"})
    same = F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("of_digest"))
    kept = rows.join(marked, same, "left").select("id", "text", "places")
    return _without(kept).withColumnRenamed("id", id_col)


def _repeated_filter(rows: DataFrame, segments: int, least_chars: int, most_bytes: int) -> list[np.ndarray]:
    """Per segment of the hash space, a Bloom filter with all hashes that occur in two rows or more."""

    def hashes(batches):
        pending: list[int] = []
        for batch in batches:
            for text in batch.column("text"):
                keys = {k for k in line_keys(text.as_py()) if len(k) >= least_chars}
                pending.extend(map(xxhash.xxh3_64_intdigest, keys))
            if len(pending) >= _PENDING:
                yield _by_segment(pending, segments)
                pending = []
        if pending:
            yield _by_segment(pending, segments)

    def build(batches):
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, single, double in zip(*(c.to_pylist() for c in batch.columns)):
                if segment not in once:
                    once[segment], twice[segment] = (np.zeros(SEGMENT_SLOTS, bool) for _ in range(2))
                seen, again = once[segment], twice[segment]
                for found, surely in ((single, False), (double, True)):
                    a, b = _slots(np.frombuffer(found, np.uint64), SEGMENT_SLOTS)
                    repeats = slice(None) if surely else seen[a] & seen[b]
                    again[a[repeats]] = again[b[repeats]] = True
                    seen[a] = seen[b] = True
        for segment, slots in twice.items():
            # Halves laid over each other keep every hash; small filters serve few repeats.
            while len(slots) > 8 and (8 * np.count_nonzero(slots) < len(slots) or len(slots) // 8 * segments > most_bytes):
                slots = slots[: len(slots) // 2] | slots[len(slots) // 2 :]
            yield pa.RecordBatch.from_pydict({"segment": [segment], "slots": [np.packbits(slots).tobytes()]})

    sent = rows.select("text").mapInArrow(hashes, "segment int, single binary, double binary")
    built = sent.repartition(segments, "segment").mapInArrow(build, "segment bigint, slots binary").collect()
    found = {row["segment"]: np.frombuffer(row["slots"], np.uint8) for row in built}
    return [found.get(segment, np.zeros(1, np.uint8)) for segment in range(segments)]


def _by_segment(hashes: list[int], segments: int) -> pa.RecordBatch:
    """Distinct hashes per segment: those that the list holds once, and those that it holds more often."""
    values, counts = np.unique(np.array(hashes, np.uint64), return_counts=True)
    segment = values % np.uint64(segments)
    parts = [(s, values[(segment == s) & (counts == 1)], values[(segment == s) & (counts > 1)]) for s in np.unique(segment)]
    numbers, single, double = zip(*parts)
    kinds = [pa.array(numbers, pa.int32()), *(pa.array([v.tobytes() for v in of], pa.binary()) for of in (single, double))]
    return pa.RecordBatch.from_arrays(kinds, names=["segment", "single", "double"])


def _slots(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places per hash in a filter whose size is a power of two."""
    mask = np.uint64(size - 1)
    return (hashes >> np.uint64(40)) & mask, (hashes >> np.uint64(16)) & mask


def _suspects(rows: DataFrame, shared, least_chars: int) -> DataFrame:
    """(id, digest, key, places): per row and suspected key, the numbers of its lines, from 0."""
    kind = rows.schema["id"].dataType.simpleString()

    def find(batches):
        filters = shared.value
        for batch in batches:
            found: list[tuple] = []
            for row, text in enumerate(batch.column("text")):
                places: dict[str, list[int]] = {}
                for place, key in enumerate(line_keys(text.as_py())):
                    if len(key) >= least_chars:
                        places.setdefault(key, []).append(place)
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, places), np.uint64, len(places))
                hit = _suspected(hashes, filters)
                found += [(row, key, at) for (key, at), yes in zip(places.items(), hit) if yes]
            owner = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(owner), batch.column("digest").take(owner),
                 pa.array([f[1] for f in found], pa.string()), pa.array([f[2] for f in found], pa.list_(pa.int32()))],
                names=["id", "digest", "key", "places"],
            )

    keyed = rows.select("id", F.xxhash64("text").alias("digest"), "text")
    return keyed.mapInArrow(find, f"id {kind}, digest bigint, key string, places array<int>")


def _suspected(hashes: np.ndarray, filters: list[np.ndarray]) -> np.ndarray:
    hit = np.zeros(len(hashes), bool)
    segment = hashes % np.uint64(len(filters))
    for s in np.unique(segment):
        of_segment, packed = np.flatnonzero(segment == s), filters[int(s)]
        a, b = _slots(hashes[of_segment], 8 * len(packed))
        read = lambda at: (packed[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1
        hit[of_segment] = (read(a) & read(b)) == 1
    return hit


def _without(rows: DataFrame) -> DataFrame:
    kind = rows.schema["id"].dataType.simpleString()

    def drop(batches):
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                lines, gone = text.as_py().split("\n"), set(places.as_py() or ())
                texts.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text.as_py())
                counts.append(len(lines))
                dropped.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                names=["id", "text", "n_lines", "n_dropped"],
            )

    return rows.mapInArrow(drop, f"id {kind}, text string, n_lines bigint, n_dropped bigint")
