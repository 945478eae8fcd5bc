"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike `rand`, the values are stable across task retries and independent of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5


def deterministic_uniform(seed: int, salt: str, key: str) -> Column:
    """Return a reproducible value in [0, 1): first 8 hex digits of MD5(`seed:salt:key`) / 2^32."""
    digest = md5(concat(lit(f"{seed}:{salt}:"), col(key).cast("string")))
    return conv(digest.substr(1, 8), 16, 10).cast("bigint") / 2**32
