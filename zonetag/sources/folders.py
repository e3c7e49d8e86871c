"""Directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_OUTDATED = "_OUTDATED"
_OUTPUT_FILE_PATTERN = re.compile(
    rf"part-.*|\..*\.crc|_SUCCESS|{_OUTDATED}|_temporary|\.spark-staging.*"
)


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so the path resolves identically on every node."""
    fs, hadoop_path = _open(spark, path)
    return (
        fs.makeQualified(hadoop_path).toUri().toASCIIString().replace(":///", ":/", 1)
    )


def entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _open(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def check_no_path_overlap(
    spark: SparkSession, outputs: Iterable[str], inputs: Iterable[str]
) -> None:
    """Raise ``ValueError`` if an output path equals, contains or is nested in an input or another output."""

    def normalize_path(path: str) -> str:
        return qualify_path(spark, path).rstrip("/") + "/"

    used_paths = [normalize_path(path) for path in inputs]
    for output in map(normalize_path, outputs):
        for other in used_paths:
            if output.startswith(other) or other.startswith(output):
                raise ValueError(f"the output {output} overlaps {other}")
        used_paths.append(output)


def mark_outdated(spark: SparkSession, folder: str) -> None:
    """Rename the ``_SUCCESS`` marker, if any, to ``_OUTDATED``. Data files remain until overwritten."""
    fs, marker = _open(spark, f"{folder}/_SUCCESS")
    if fs.exists(marker) and not fs.rename(
        marker, _open(spark, f"{folder}/{_OUTDATED}")[1]
    ):
        raise OSError(f"cannot mark {folder} as outdated")


def check_safe_to_overwrite(
    spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise ``ValueError`` if ``folder`` contains anything but full or partial output with the same layout."""
    partition_prefixes = tuple(f"{column}=" for column in partition_by[:1])
    unexpected_entries = [
        name
        for name in entries(spark, folder)
        if not (
            _OUTPUT_FILE_PATTERN.fullmatch(name) or name.startswith(partition_prefixes)
        )
    ]
    if unexpected_entries:
        raise ValueError(
            f"{folder} holds {unexpected_entries[0]}, which is no earlier result; not replacing it"
        )


def create_overwrite_writer(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites previous output in ``folder`` and writes a ``_SUCCESS`` marker."""
    check_safe_to_overwrite(df.sparkSession, folder, partition_by)
    return (
        df.write.mode("overwrite")
        .partitionBy(list(partition_by))
        .options(
            path=folder,
            **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"},
            partitionOverwriteMode="static",
        )
    )


def overwrite_table(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    create_overwrite_writer(df, folder, partition_by).format("parquet").save()
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
