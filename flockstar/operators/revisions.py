"""Applying later extracts (revisions) of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstar.operators.grouping import latest_by_key
from flockstar.operators.sizing import fits_broadcast


def revision_order(extracted_at: str = "extracted_at", columns: list[str] | None = None) -> list:
    """Ordering that makes the latest extract win.

    Rows with an extract time beat the base row (NULL time); among extracts the
    later one wins; a hash of the row breaks exact ties the same way every run.
    """
    tiebreak = F.xxhash64(*[F.col(c) for c in columns]) if columns else F.lit(0)
    return [F.col(extracted_at).isNotNull().alias("__has"),
            F.col(extracted_at).alias("__at"), tiebreak.alias("__tie")]


def apply_revisions(base: DataFrame, revisions: DataFrame, keys: list[str],
                    extracted_at: str = "extracted_at") -> DataFrame:
    """One row per key of ``base`` or ``revisions``: its latest revision, else the base row.

    The base rows get a NULL ``extracted_at``.  Repeated revisions collapse, and
    file order does not matter.  Only the revisions are grouped (with
    ``max_by``, so a key with very many revisions is reduced before the
    shuffle); base rows whose key has no revision are kept by an anti-join
    against the revised keys, which is broadcast when small so the base table
    is streamed rather than shuffled.
    """
    cols = list(revisions.columns)
    order = revision_order(extracted_at, cols)
    ranked = revisions.select(*cols, F.struct(*order).alias("__order"))
    latest = latest_by_key(ranked, keys, ["__order"]).select(*cols)
    revised = latest.select(*[F.col(k).alias(f"__r_{k}") for k in keys])
    side = F.broadcast(revised) if fits_broadcast(revisions) else revised
    cond = None
    for k in keys:
        c = base[k] == side[f"__r_{k}"]
        cond = c if cond is None else cond & c
    untouched = base.join(side, cond, "left_anti") \
        .withColumn(extracted_at, F.lit(None).cast("timestamp")).select(*cols)
    return untouched.unionByName(latest)
