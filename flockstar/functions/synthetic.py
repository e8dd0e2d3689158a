"""Repeatable placeholder measures.

Some fact measures have no source yet and are filled with synthetic values.
Each value is a deterministic draw from a hash of the row's natural key and a
per-measure salt: the same key always gets the same value, whatever the
partitioning or the number of workers, and different keys are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Testimony counts and their weights (out of 19), in the same order.
TESTIMONY_VALUES = [0, 2, 3, 5, 8]
TESTIMONY_WEIGHTS = [8, 5, 3, 2, 1]
# Service requests are uniform on 0..9.
SERVICE_REQUEST_CHOICES = 10
# Pledges are uniform on 0..329999, rounded to thousands (halves to even).
PLEDGE_UPPER = 330000
PLEDGE_DIGITS = -3


def keyed_draw(key: Column, salt: str) -> Column:
    """A uniform 32-bit draw: the first 8 hex digits of md5('<key>:<salt>')."""
    digest = F.md5(F.concat(key.cast("string"), F.lit(":" + salt)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def weighted_choice(draw: Column, values=TESTIMONY_VALUES, weights=TESTIMONY_WEIGHTS) -> Column:
    """Pick ``values[i]`` with probability ``weights[i] / sum(weights)``."""
    point = draw % sum(weights)
    expr, upper = None, 0
    for value, weight in zip(values[:-1], weights[:-1]):
        upper += weight
        expr = F.when(point < upper, value) if expr is None else expr.when(point < upper, value)
    return (expr.otherwise(values[-1]) if expr is not None else F.lit(values[-1])).cast("int")


def uniform_int(draw: Column, choices: int = SERVICE_REQUEST_CHOICES) -> Column:
    """A whole number from 0 to ``choices - 1``, uniformly."""
    return (draw % choices).cast("int")


def rounded_amount(draw: Column, upper: int = PLEDGE_UPPER, digits: int = PLEDGE_DIGITS) -> Column:
    """A uniform whole number below ``upper``, rounded half-to-even at ``digits``."""
    return F.bround(draw % upper, digits).cast("bigint")
