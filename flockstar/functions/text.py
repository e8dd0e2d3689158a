"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, exactly as stored; NULL if either is NULL.

    ``concat`` (unlike ``concat_ws``) propagates NULL, which is what we want.
    """
    return F.concat(first, F.lit(" "), last)


def title_case(text: Column) -> Column:
    """Capitalise every letter that starts the text or follows a non-letter.

    All other letters become lower case and non-letters are unchanged, so
    ``'fEMALE'`` gives ``'Female'`` and ``'non-binary'`` gives ``'Non-Binary'``.
    The text is cut after each non-letter and each piece is passed to
    ``initcap``; plain ``initcap`` only restarts words after white space.
    """
    pieces = F.split(text, r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda piece: F.initcap(piece)), "")


def short_id(text: Column) -> Column:
    """An id in as few bytes as it takes: equal exactly where the texts are equal, NULL where they are NULL.

    A UUID in its usual form becomes its 16 bytes instead of 36 characters that
    compress badly.  Any other text keeps its own bytes; where they are 16, one that no
    text holds is added, so that it cannot be taken for a UUID.
    """
    uuid = text.rlike(r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z")
    own = text.cast("binary")
    return F.when(uuid, F.unhex(F.translate(text, "-", ""))).when(F.octet_length(text) == 16, F.concat(own, F.lit(b"\xff"))).otherwise(own)
