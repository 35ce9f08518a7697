"""Versioned Parquet tables keyed by micro-batch id.

A micro-batch ``n`` writes version ``n`` of its tables with overwrite, so a
retried batch rewrites the same files, and reads the newest version below
``n``. Structured Streaming re-runs an uncommitted batch with the same id
after a restart, which makes the whole step exactly-once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def versions(spark: SparkSession, root: str) -> list[int]:
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            out.append(int(name[len("batch="):]))
    return sorted(out)


def write_small_json(spark: SparkSession, root: str, batch_id: int, value: dict) -> None:
    """Write a few scalars as ``batch=<id>/value.json`` plus a ``_SUCCESS`` marker."""
    fs, _ = _fs(spark, root)
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(version_path(root, batch_id))
    fs.mkdirs(folder)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(folder, "value.json"), True)
    try:
        out.write(bytearray(json.dumps(value).encode("utf-8")))
    finally:
        out.close()
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), True).close()


def read_small_json(spark: SparkSession, root: str, batch_id: int) -> dict:
    fs, _ = _fs(spark, root)
    jvm = spark._jvm
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(version_path(root, batch_id), "value.json"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = reader.readLine()
    finally:
        stream.close()
    return json.loads(text) if text else {}


def start_run(spark: SparkSession, root: str) -> int:
    """Note that a run of a job starts; return its number, from 1."""
    number = max(versions(spark, root), default=0) + 1
    write_small_json(spark, root, number, {"run": number})
    return number


def read_version(spark: SparkSession, root: str, batch_id: int | None, schema: str) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, batch_id))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder (only ever called for those the caller wrote itself in the same run)."""
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)


def remove_version(spark: SparkSession, root: str, batch_id: int) -> None:
    """Delete one version folder, under the same condition."""
    remove_folder(spark, version_path(root, batch_id))
