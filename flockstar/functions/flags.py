"""Flags and bands derived from person attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no baptism date".
BAPTISM_BLANKS = ("", "Null")
# Texts that mean "not a volunteer".
VOLUNTEER_BLANKS = ("", "Null", "false")

# Age bands in order: (label, lowest age, highest age), limits inclusive; the
# last band has no upper limit.
AGE_BANDS = [("1 - 12", 0, 12), ("13 - 16", 13, 16), ("17 - 40", 17, 40),
             ("41 - 64", 41, 64), ("65+", 65, None)]
KID_BAND = "1 - 12"
NOT_A_KID = "Not a Kid"


def present_unless(text: Column, blanks) -> Column:
    """False when ``text`` is NULL or exactly one of ``blanks``, else true."""
    return F.coalesce(~text.cast("string").isin(*blanks), F.lit(False))


def baptism_flag(baptism_date: Column) -> Column:
    return present_unless(baptism_date, BAPTISM_BLANKS)


def volunteer_flag(volunteer_type: Column) -> Column:
    return present_unless(volunteer_type, VOLUNTEER_BLANKS)


def age_band(age: Column, bands=AGE_BANDS) -> Column:
    """Label of the band holding ``age``; NULL for NULL or negative ages."""
    expr = None
    for label, low, high in bands:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def kid_class(band: Column, grade: Column) -> Column:
    """The grade for children, ``'Not a Kid'`` for everyone else (NULL band too)."""
    return F.when(band == KID_BAND, grade).otherwise(NOT_A_KID)
