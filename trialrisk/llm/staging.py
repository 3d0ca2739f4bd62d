"""Small helpers the corpus operators share: stored intermediates, text bytes, ordered totals."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from trialrisk.session import run_dir


#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Known(dict):
    """A bounded cache that works out what it lacks.

    It holds two generations of up to ``most`` entries: when the new one is
    full it becomes the old one, and what is still in use moves over.
    """

    def __init__(self, work_out, most: int = 400_000):
        super().__init__()
        self.work_out, self.most, self.old = work_out, most, {}

    def __missing__(self, key):
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        value = self.old.get(key)
        self[key] = value = self.work_out(key) if value is None else value
        return value


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    What follows starts from files, so a lost executor never repeats the work
    before them, and adaptive execution knows their size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_places(df: DataFrame) -> tuple[DataFrame, Column, Column]:
    """``df`` with two columns that tell its rows apart: a hash of the file each is read from, and its place there.

    They cost no copy of a table that is read from Parquet files; any other is
    stored first.
    """
    try:
        place = df.metadataColumn("_metadata")
        df.select(place["row_index"])
    except AnalysisException:
        df = staged(df, "rows")
        place = df.metadataColumn("_metadata")
    return df, F.xxhash64(place["file_path"]), place["row_index"]


def without_rows(df: DataFrame, dropped: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df`` (as from :func:`row_places`) without the rows that ``dropped`` (``file``, ``place``) lists.

    The rows of ``df`` stay where they are read.  The list is sent to them for
    some files at a time: up to ``most`` places, or those of one file.
    """
    df, file, place = row_places(df)
    counts = dropped.groupBy("file").count().orderBy("file").collect()
    parts, size = [[]], 0
    for row in counts:
        if size and size + row["count"] > most:
            parts.append([])
            size = 0
        parts[-1].append(row["file"])
        size += row["count"]
    firsts = [part[0] for part in parts[1:]]
    kept = []
    for low, high in zip([None, *firsts], [*firsts, None], strict=True):
        few, rows = dropped, df
        if low is not None:
            few, rows = few.where(F.col("file") >= low), rows.where(file >= low)
        if high is not None:
            few, rows = few.where(F.col("file") < high), rows.where(file < high)
        few = F.broadcast(few)
        kept.append(rows.join(few, (file == few["file"]) & (place == few["place"]), "left_anti"))
    return reduce(DataFrame.unionAll, kept)


def utf8(column: pa.Array) -> list[bytes]:
    """The bytes of a binary column; null counts as empty."""
    return [value or b"" for value in column.to_pylist()]


def in_fold(folds: int, fold: int) -> Column:
    """True where the CRC-32 of ``doc_id`` as text leaves remainder ``fold``; a null id counts as empty text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % folds == fold


def running_total(df: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``amount`` over all rows before this one in ``order``.

    Rows are dealt into ranges of the order once and summed within each range;
    the only rows that meet in one task are the totals, one per range.
    """
    schema = StructType(list(df.schema.fields)).add("_before", LongType()).add("_range", IntegerType())

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            amounts = pc.fill_null(batch.column(amount), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = total + np.cumsum(amounts)
            before = sums - amounts
            total = int(sums[-1]) if len(sums) else total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(before), pa.array(np.full(len(before), part, np.int32))], names=schema.names
            )

    ranged = staged(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(within, schema), "ranges")
    totals = {r["_range"]: r["total"] for r in ranged.groupBy("_range").agg(F.sum(amount).alias("total")).collect()}
    starts, total = {}, 0
    for part in sorted(totals):
        starts[part] = total
        total += totals[part] or 0
    if not starts:
        return ranged.withColumnRenamed("_before", name).drop("_range")
    offset = F.try_element_at(F.array(*[F.lit(starts.get(i, 0)).cast("long") for i in range(max(starts) + 1)]), F.col("_range") + 1)
    return ranged.withColumn(name, F.col("_before") + offset).drop("_before", "_range")
