"""Running totals of documents and tokens by source, language and tokenizer version.

Totals are never recounted.  Each batch of changes is reduced to signed sums and
appended to a ledger: added documents count up, removed ones count down, and a
revised document is removed as it was and added as it is.  A batch has a name
and is committed once; repeating it changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstar.llm.cached_tokens import tokenizer
from flockstar.llm.text_arrays import chunks
from flockstar.sources.warehouse import Warehouse

TABLE = "token_counts"
KEYS = ["source", "lang", "tokenizer"]


def counted(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``source``, ``lang`` and ``tokens`` of every row; a NULL text has no tokens, a missing column is NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_file)
        for part in chunks(batches):
            tokens = np.diff(encoder.encode(part.column("text"))[1])
            yield pa.RecordBatch.from_arrays([part.column("source"), part.column("lang"), pa.array(tokens, pa.int64())], ["source", "lang", "tokens"])

    columns = [(documents[c] if c in documents.columns else F.lit(None)).cast("string").alias(c) for c in ("source", "lang", "text")]
    return documents.select(*columns).mapInArrow(run, "source string, lang string, tokens long")


def record_changes(ledger: Warehouse, batch: str, tokenizer_file: str, version: str,
                   added: DataFrame | None = None, removed: DataFrame | None = None) -> bool:
    """Commit the signed sums of one batch; False if a batch of that name is committed already.

    Repeated rows count as often as they occur, with or without a doc_id.
    """
    if ledger.committed_by(TABLE, batch):
        return False
    signed = [counted(documents, tokenizer_file).withColumn("sign", F.lit(sign).cast("long"))
              for documents, sign in ((added, 1), (removed, -1)) if documents is not None]
    if not signed:
        return False
    sums = reduce(DataFrame.unionByName, signed).withColumn("tokenizer", F.lit(version)).groupBy(*KEYS).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    return ledger.append(TABLE, sums, run=batch, once=True) is not None


def token_totals(ledger: Warehouse) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens``; groups without documents are left out."""
    return ledger.read(TABLE).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
