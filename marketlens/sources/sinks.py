"""Folders on shared storage, and rows laid out for partitioned writes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def existing_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Partition values present as ``column=value`` folders (one listing call)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return set()
    prefix = f"{column}="
    out = set()
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.add(name[len(prefix):])
    return out


#: Rows that one task sorts and writes; whole field tests take about 150 MB.
TASK_ROWS = 1 << 18
_LEAST_ROWS = 1 << 14
#: Up to this many tasks, a shuffle writes rows as they come; for more, it holds
#: and spills them.  So tasks get up to ``_MOST_TIMES`` as many rows first.
_TASKS = 192
_MOST_TIMES = 8


def clustered(df: DataFrame, columns: Sequence[str], *tie_breakers: str) -> DataFrame:
    """Bring rows of equal ``columns`` together before a write partitioned by them.

    Each task gets a bounded number of rows, however many there are: those of
    a few adjacent values, or an even share of a value that has more.  So a
    task writes few files, and its sort stays in memory.  The values are
    counted first, for which only a few columns are read.
    """
    spark = df.sparkSession
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows")).orderBy(*columns).collect()
    starts = [0, *accumulate(r["_rows"] for r in counts)]
    size = min(TASK_ROWS, max(_LEAST_ROWS, starts[-1] // spark.sparkContext.defaultParallelism))
    size = max(size, min(starts[-1] // _TASKS, _MOST_TIMES * TASK_ROWS))
    keys = [f"_key{k}" for k in range(len(columns))]
    fields = [T.StructField(k, df.schema[c].dataType) for k, c in zip(keys, columns, strict=True)]
    fields += [T.StructField(n, T.LongType()) for n in ("_rows", "_start")]
    places = spark.createDataFrame([(*r, s) for r, s in zip(counts, starts, strict=False)], T.StructType(fields))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(k)) for c, k in zip(columns, keys, strict=True)))
    place = F.col("_start") + F.pmod(F.xxhash64(*tie_breakers), F.col("_rows"))
    dealt = df.join(F.broadcast(places), same, "left").withColumn("_task", (place / size).cast("int"))
    # Sorting by the partition columns first spares the write a sort of its own;
    # the tie-breakers let readers skip parts of a file.
    return (
        dealt.select(*df.columns, "_task")
        .repartitionById(starts[-1] // size + 1, "_task")
        .drop("_task")
        .sortWithinPartitions(*columns, *tie_breakers)
    )
