"""Size estimates used to choose between plans.

Catalyst keeps a size estimate for every plan: file sizes for scans, and for
joins the product of their inputs (an upper bound).  Choosing broadcast or
the number of ranges from it needs no Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` in bytes."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(size.toString())


def broadcast_limit(spark) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes (-1 when disabled)."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b")).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[:-len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[:-len(suffix)]) * units[suffix]
    return int(raw)


def fits_broadcast(df: DataFrame) -> bool:
    """True when the estimate of ``df`` is under the broadcast threshold."""
    limit = broadcast_limit(df.sparkSession)
    return limit > 0 and estimated_bytes(df) <= limit
