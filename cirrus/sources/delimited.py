"""Headerless comma-separated output, and reading it back."""

from __future__ import annotations

import os
import shutil
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _file_system_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks and driver can open it themselves; None on other kinds of storage."""
    where = urlparse(path)
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return where.path if (where.scheme or urlparse(default).scheme) == "file" else None


def _join_files(spark: SparkSession, folder: str) -> None:
    """Make one file of the data files just written to ``folder``; each task copies one of them to its place."""
    names = sorted(name for name in os.listdir(folder) if name[0] not in "._")
    if len(names) < 2:
        return
    places, end = [], 0
    for name in names:
        places.append((f"{folder}/{name}", end))
        end += os.path.getsize(f"{folder}/{name}")
    whole = f"{folder}/_whole"
    with open(whole, "xb") as out:
        out.truncate(end)

    def copy(place: tuple[str, int]) -> None:
        with open(place[0], "rb") as part, open(whole, "r+b") as out:
            out.seek(place[1])
            shutil.copyfileobj(part, out, 1 << 20)

    spark.sparkContext.parallelize(places, len(places)).foreach(copy)
    for name in names:
        checksum = f"{folder}/.{name}.crc"
        if os.path.exists(checksum):
            os.remove(checksum)
    os.replace(whole, f"{folder}/{names[0]}")
    for name in names[1:]:
        os.remove(f"{folder}/{name}")


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write ``df`` as headerless CSV, fields separated by ',' and rows ended by '\\n'.

    With ``single_file`` the folder holds exactly one data file. On a file system that all
    tasks share, they write it together, each its own part. Other storage takes a file from one
    writer only, as does ``mode`` "append" or "ignore", so all rows go through one task there;
    leave it off for large outputs of that kind.
    """
    folder = _file_system_path(df.sparkSession, path) if single_file and mode not in ("append", "ignore") else None
    out = df.repartition(1) if single_file and folder is None else df
    (
        out.write.mode(mode)
        .option("header", "false")
        .option("sep", ",")
        .option("lineSep", "\n")
        .option("quoteAll", "false")
        .option("escapeQuotes", "false")
        .csv(path)
    )
    if folder is not None:
        _join_files(df.sparkSession, folder)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV written by ``write_csv`` with an explicit schema; malformed rows fail."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", ",")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of the data files in a written folder; hidden and marker files are skipped."""
    listing = spark.read.format("binaryFile").load(path).select("path")
    return sorted(row.path for row in listing.collect())
