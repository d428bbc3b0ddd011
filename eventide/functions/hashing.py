"""The visitor-count hash: a one-hash bitmap offset per user."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def visitor_offset(user_id: Column, seed: int = 61, bits: int = 29) -> Column:
    """Bitmap offset of a user id under the multiplicative string hash.

    The id is written in decimal; ``h`` starts at 0 and becomes ``h * seed + code(c)`` for each
    character in wrapping signed 32-bit arithmetic; the offset is the low ``bits`` bits of ``h``.
    Working modulo ``2**bits`` throughout gives the same low bits as the 32-bit wrap, because
    ``2**bits`` divides ``2**32``, and keeps every step inside a bigint.
    """
    if not 1 <= bits <= 32:
        raise ValueError("bits must be between 1 and 32")
    mask = (1 << bits) - 1
    text = user_id.cast("string")
    return F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("bigint"),
        lambda h, c: (h * F.lit(seed) + F.ascii(c).cast("bigint")).bitwiseAND(F.lit(mask)),
    )
