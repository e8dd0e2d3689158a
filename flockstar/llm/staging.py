"""Columns that ride along, and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstar.operators.staging import stage

REST = "_rest"


def id_and_text(documents: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text``, so no other column can clash with an operator's own."""
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].cast("string").alias("text"))


def packed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one struct, whatever their names are."""
    rest = [documents[c] for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].cast("string").alias("text"),
                            (F.struct(*rest) if rest else F.lit(None).cast("struct<none:int>")).alias(REST))


def unpacked(df: DataFrame, columns: list[str], **new) -> DataFrame:
    """The inverse of :func:`packed`: ``columns`` in their order."""
    return df.select(*[F.col(c) if c in ("doc_id", "text") else F.col(REST)[c].alias(c) for c in columns],
                     *[v.alias(k) for k, v in new.items()])
