"""Key hashing for repeatable samples and splits: the same seed always places
a key at the same point of [0, 1)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_fraction(key: Column, seed: int) -> Column:
    """The key's position in [0, 1): the first 8 hex digits of MD5('seed:key')
    read as an unsigned 32-bit number, divided by 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(2 ** 32)
