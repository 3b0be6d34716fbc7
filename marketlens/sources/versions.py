"""Partitioned tables that change all at once.

Every write goes to a folder of its own.  A small pointer file then names, for
each partition, the folders that hold it now.  Readers follow the newest
pointer, so a job that stops at any point leaves either the old table or the
new one.  Older folders stay until the owner of the table removes them.

    <path>/version=<id>/<column>=<value>/*.parquet
    <path>/_pointers/<number>.json
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.sources.sinks import _fs, existing_partitions

_POINTERS = "_pointers"
_NULL = "__HIVE_DEFAULT_PARTITION__"


def _pointer_names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _fs(spark, os.path.join(path, _POINTERS))
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if n.endswith(".json"))


def current_partitions(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The folders of each partition, below ``path``."""
    names = _pointer_names(spark, path)
    if not names:
        return {}
    fs, file = _fs(spark, os.path.join(path, _POINTERS, names[-1]))
    stream = fs.open(file)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def partition_name(value: object) -> str:
    """The name under which the partition of ``value`` is listed."""
    return _NULL if value is None else str(value)


def _switch(spark: SparkSession, path: str, partitions: dict[str, list[str]]) -> None:
    """Make ``partitions`` the table; the file gets its name when it is complete."""
    names = _pointer_names(spark, path)
    number = int(names[-1].removesuffix(".json")) + 1 if names else 0
    fs, draft = _fs(spark, os.path.join(path, _POINTERS, f".{uuid.uuid4().hex}"))
    stream = fs.create(draft)
    try:
        stream.write(bytearray(json.dumps(partitions).encode()))
    finally:
        stream.close()
    _, final = _fs(spark, os.path.join(path, _POINTERS, f"{number:012d}.json"))
    if not fs.rename(draft, final):
        raise RuntimeError(f"{final} exists: another job changed the table meanwhile")


def _leaves(spark: SparkSession, path: str, folder: str, columns: Sequence[str]) -> Iterator[tuple[str, str]]:
    """Each value of the last column and its folder."""
    for name in sorted(existing_partitions(spark, os.path.join(path, folder), columns[0])):
        below = f"{folder}/{columns[0]}={name}"
        if len(columns) == 1:
            yield name, below
        else:
            yield from _leaves(spark, path, below, columns[1:])


def replace_current(df: DataFrame, path: str, columns: Sequence[str], replaced: Iterable[object] | None = None) -> None:
    """Write ``df`` in folders by ``columns``, then switch to it.

    With ``replaced`` None it becomes the whole table.  Otherwise it takes the
    place of those values of the last column; one that ``df`` lacks is then
    empty.  Rows of other values are added to those that the table has.
    ``None`` stands for rows without a value.
    """
    spark, version = df.sparkSession, f"version={uuid.uuid4().hex}"
    df.write.partitionBy(*columns).parquet(os.path.join(path, version))
    partitions: dict[str, list[str]] = {}
    if replaced is not None:
        gone = {partition_name(v) for v in replaced}
        partitions = {k: v for k, v in current_partitions(spark, path).items() if k not in gone}
    for name, folder in _leaves(spark, path, version, columns):
        partitions.setdefault(name, []).append(folder)
    _switch(spark, path, partitions)


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table as it is now, with the columns of ``schema``.

    Without ``schema`` the columns come from the files, so there must be rows.
    """
    folders = [os.path.join(path, f) for found in current_partitions(spark, path).values() for f in found]
    if schema is None:
        return spark.read.option("basePath", path).parquet(*folders).drop("version")
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)
