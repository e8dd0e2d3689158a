"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flockstar.session import scratch_dir


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return it read back.

    Later steps read files instead of repeating the work, and a lost executor
    costs only a re-read.  Ids of random digits take half the space with zstd.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
