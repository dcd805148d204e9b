"""Near-duplicate embeddings: random-hyperplane hash tables, exact cosines, connected components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.graph import connected_components, smallest_reachable
from surveyspark.session import save_table

BUCKET_ROWS = 256
BLOCK_ROWS = 1024
MISSED = 1e-4


def embedding_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
) -> DataFrame:
    """One row per vector: `id_col`, n_links, component_id, kept.

    Vectors of the same label and length are linked when their cosine, in double precision,
    is at least `cosine`. n_links counts the other vectors linked directly; component_id is
    the smallest id reachable by links; kept marks the row that carries it. A row links with
    nothing when its label or vector is null, or the vector is empty, all zeros or holds a
    null, NaN or infinity. Ids must be unique and not null; other columns are ignored; an empty
    table gives an empty result. No false link is reported, and a pair exactly at the threshold is
    missed with a probability of at most `MISSED`.
    """
    x = F.col("vector")
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    sound = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = rows.where(F.col("label").isNotNull() & sound & F.exists(x, lambda v: v != 0))
    # Equal vectors are linked for certain; one of each stands for all its copies.
    classes = usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = save_table(classes, "distinct-vectors")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    found = save_table(_compare(_buckets(classes, *hash_shape(largest, cosine)), cosine), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found.select("id", "root")).withColumnRenamed("component", "smallest")
    members = classes.withColumnRenamed("first", "id").join(counts, "id", "left").join(component, "id", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest", "id").alias("component_id"),
    )
    linked = usable.join(members, ["label", "vector"]).select("id", "n_links", "component_id")
    component_id = F.coalesce("component_id", "id")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component_id.alias("component_id"),
        (F.col("id") == component_id).alias("kept"),
    )


def hash_shape(rows: int, cosine: float) -> tuple[int, int]:
    """(tables, bits): signs per table so that `rows` fall into buckets of about `BUCKET_ROWS`, and enough tables.

    Two vectors at the angle t lie on the same side of a random plane with a probability of 1 - t / pi.
    """
    bits = max(1, math.ceil(math.log2(max(1, rows / BUCKET_ROWS))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return (math.ceil(math.log(MISSED) / math.log1p(-together)) if together < 1 else 1), bits


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, scaled to length 1."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _buckets(classes: DataFrame, tables: int, bits: int) -> DataFrame:
    """Each vector once per table and pair of blocks: (bucket, tbl, i, j, at, id, copies, signs, vector).

    A bucket with many vectors is cut into blocks, and each pair of blocks is one group, so a
    group never exceeds two blocks.
    """

    def sign(batches):
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            signatures = np.zeros((len(vectors), tables), np.int32)
            for size in np.unique(sizes):
                planes = np.random.default_rng(11).standard_normal((size, tables * bits))
                of_size = np.flatnonzero(sizes == size)
                signs = (_matrix(vectors.take(pa.array(of_size))) @ planes > 0).reshape(-1, tables, bits)
                signatures[of_size] = (signs << np.arange(bits)).sum(axis=2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(signatures), pa.list_(pa.int32()))], names=[*batch.schema.names, "signs"]
            )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in classes.schema)
    signed = save_table(classes.mapInArrow(sign, f"{kinds}, signs array<int>"), "vector-signs")
    placed = signed.select("*", F.posexplode("signs").alias("tbl", "sign")).withColumnRenamed("first", "id")
    placed = placed.withColumn("bucket", F.xxhash64("label", F.size("vector"), "tbl", "sign"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    placed = placed.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS).cast("int"))
    placed = placed.withColumn("at", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select(
        "bucket", "tbl", F.least("at", "other").alias("i"), F.greatest("at", "other").alias("j"),
        "at", "id", "copies", "signs", "vector",
    )


def _compare(rows: DataFrame, cosine: float) -> DataFrame:
    """Exact cosines inside each group: (id, links, root). A pair counts in its first common table only.

    root is the smallest id that a vector reaches by the links inside its group.
    """

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        _, tbl, i, j = (k.as_py() for k in key)
        ids, at, copies = (table.column(c).to_numpy() for c in ("id", "at", "copies"))
        signs = table.column("signs").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        matrix = _matrix(table.column("vector"))
        linked = matrix @ matrix.T >= cosine
        np.fill_diagonal(linked, False)
        a, b = np.nonzero(linked)
        new = ~(signs[a, :tbl] == signs[b, :tbl]).any(axis=1) & ((i == j) | (at[a] != at[b]))
        links = np.bincount(a[new], copies[b[new]], len(ids)).astype(np.int64)
        root = smallest_reachable(linked, ids) if len(a) else ids
        some = (links > 0) | (root != ids)
        return pa.table({"id": ids[some], "links": links[some], "root": root[some]})

    return rows.groupBy("bucket", "tbl", "i", "j").applyInArrow(compare, "id bigint, links bigint, root bigint")
