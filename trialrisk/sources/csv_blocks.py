"""Read large CSV files with quoted line breaks by many tasks.

Whether a line break ends a record depends on the quotes before it, back to
the start of the file.  So the quotes of every file block are counted first,
in parallel; the running parity of the blocks then tells each task whether its
block begins inside a quoted field.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST", "dateFormat": "yyyy-MM-dd",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
PARTS = "file string, block long, place long, begins boolean, ends boolean, text string"


def record_parts(spark: SparkSession, path: str) -> DataFrame:
    """The records of the files at ``path``: whole ones, and the parts of those that cross into another block.

    A part that ``begins`` starts a record, one that ``ends`` completes it;
    ``block`` and ``place`` give their order in the ``file``.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("_metadata.file_path", "_metadata.file_block_start", (F.expr("length(value) - length(replace(value, '\"', ''))") % 2).alias("odd"), "value")
    inside, before = {}, {}
    # One row per file block: the planner holds a list of them as well.
    blocks = lines.groupBy("file_path", "file_block_start").agg((F.sum("odd") % 2).alias("odd"))
    for file, start, odd in sorted(map(tuple, blocks.collect())):
        inside[file, start] = before.get(file, False)
        before[file] = inside[file, start] != bool(odd)
    shared = spark.sparkContext.broadcast(inside)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, begins, opened, place = None, [], True, False, 0
        for batch in batches:
            rows = []
            for file, start, odd, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (file, start) != key:
                    if held:
                        rows.append((*key, place, begins, False, "\n".join(held)))
                    key, held, place = (file, start), [], 0
                    opened = shared.value[key]
                    begins = not opened
                held.append(line)
                opened ^= bool(odd)
                if not opened:
                    rows.append((*key, place, begins, True, "\n".join(held)))
                    held, begins, place = [], True, place + 1
            yield parts(rows)
        if held:
            yield parts([(*key, place, begins, False, "\n".join(held))])

    def parts(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
        columns = list(zip(*rows, strict=True)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[p.split()[0] for p in PARTS.split(", ")])

    return lines.mapInArrow(cut, PARTS)


def read_csv_blocks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of CSV files with a header, as one task per file would read them, but with a task for every block.

    Empty lines are no records.  Only records that cross from one block into
    the next are shuffled, at most one for each block.
    """
    parts = record_parts(spark, path)
    whole = parts.where("begins AND ends AND NOT (block = 0 AND place = 0)").select("text")
    order = Window.partitionBy("file").orderBy("block", "place")
    crossing = parts.where("NOT (begins AND ends)").withColumn("record", F.sum(F.col("begins").cast("int")).over(order))
    crossing = crossing.groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("block", "place", "text"))).alias("parts")
    )
    crossing = crossing.where("NOT (parts[0].block = 0 AND parts[0].place = 0)").select(F.array_join("parts.text", "\n").alias("text"))
    records = whole.union(crossing).select(F.regexp_replace("text", "\r$", "").alias("text")).where("text != ''")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return records.select(F.from_csv("text", fields, OPTIONS).alias("row")).select("row.*")
