"""CSV records of large files whose quoted fields may hold line breaks, read by many tasks.

Whether a line break ends a record depends on how many quotes come before it. A first pass counts them per
block of a file, which tells where each block begins: between records or inside a field. Then every task joins the
lines of its own blocks to records. Only records that cross a block's end are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = ["file", "block"]
PIECE = "file string, block bigint, continued boolean, unfinished boolean, record string"


def _join_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of whole blocks, in order, to records; the header line of each file is left out.

    `continued` and `unfinished` mark what belongs to a record of an earlier and of a later block.
    """
    place, lines, inside, continued = None, [], False, False
    names = [column.split()[0] for column in PIECE.split(", ")]
    for batch in batches:
        found = []
        for file, block, begins_inside, line in batch.itertuples(index=False):
            if (file, block) != place:
                if lines:
                    found.append((*place, continued, True, "\n".join(lines)))
                place, lines, inside, continued = (file, block), [], begins_inside, begins_inside
                if block == 0:
                    continue
            lines.append(line)
            inside ^= line.count('"') % 2 == 1
            if not inside:
                found.append((*place, continued, False, "\n".join(lines)))
                lines, continued = [], False
        yield pd.DataFrame(found, columns=names)
    if lines:
        yield pd.DataFrame([(*place, continued, True, "\n".join(lines))], columns=names)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the headed CSV files at `path`, in the column `record`.

    Quotes inside a quoted field are doubled, and a header is one line. Blank lines are no records. Where lines
    end in \\r\\n, line breaks inside fields become \\n, as in Spark's own reader. The files are read three
    times, each time by as many tasks as they have blocks.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*BLOCK).agg(F.sum(quotes).alias("quotes"))
    inside = blocks.select(*BLOCK, (F.sum("quotes").over(earlier) % 2 == 1).alias("inside")).where("inside")
    # At most one row per block of the input, so it fits in every task; a broadcast also keeps the lines in order.
    placed = lines.join(F.broadcast(inside), BLOCK, "left")
    pieces = placed.select(*BLOCK, F.coalesce("inside", F.lit(False)).alias("inside"), "value").mapInPandas(
        _join_lines, PIECE
    )
    whole = pieces.where("not continued and not unfinished").select("record")
    in_order = Window.partitionBy("file").orderBy("block", F.desc("continued"))
    crossing = pieces.where("continued or unfinished").withColumn("number", F.count_if(~F.col("continued")).over(in_order))
    parts = F.array_sort(F.collect_list(F.struct("block", "record")))
    joined = crossing.groupBy("file", "number").agg(F.array_join(parts["record"], "\n").alias("record"))
    records = whole.unionByName(joined.select("record"))
    windows = F.regexp_replace("record", r"\r(\n|\z)", "$1")
    plain = F.when(F.endswith("record", F.lit("\r")), windows).otherwise(F.col("record"))
    return records.select(plain.alias("record")).where("trim(record) != ''")
