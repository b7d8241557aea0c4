"""Helpers for measuring a job's bytes read and disk usage."""

from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

_Result = TypeVar("_Result")


def get_parquet_size(folder: Path) -> int:
    """Return the total size in bytes of all Parquet files under a folder."""
    return sum(path.stat().st_size for path in folder.rglob("*.parquet"))


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files that a local session has on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def measure_bytes_read(
    spark: SparkSession, job: Callable[[], _Result]
) -> tuple[_Result, int]:
    """Run a job and return its result and the bytes Spark read from files while it ran."""

    def get_total_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    bytes_before = get_total_bytes_read()
    return job(), get_total_bytes_read() - bytes_before
