"""Deterministic stand-in values derived from a hash of (seed, field, id).

Attributes that a demo data set lacks (phone numbers, postcodes, house numbers)
are filled with reproducible pseudo-random integers: the same seed, field name
and id always give the same value, on every executor and on every retry.

h(field) is the integer value of the first 15 hexadecimal digits of the MD5 of
the UTF-8 text ``seed|field|id``; the stand-in is ``lo + h mod (hi - lo)``,
a value in [lo, hi).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_int(seed: int, field: str, id_text: Column) -> Column:
    """A non-negative 60-bit integer from MD5 of ``seed|field|id``."""
    digest = F.md5(F.concat(F.lit(f"{seed}|{field}|"), id_text))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def stand_in_int(seed: int, field: str, id_text: Column, lo: int, hi: int) -> Column:
    """A reproducible integer in [lo, hi) for the row whose id is ``id_text``."""
    return F.lit(lo).cast("long") + F.pmod(hash_int(seed, field, id_text), F.lit(hi - lo).cast("long"))
