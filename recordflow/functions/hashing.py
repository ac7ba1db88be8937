"""Stable hash buckets.

Spark's ``hash`` is 32-bit Murmur3 (x86, seed 42) over the UTF-8 bytes of a
string, with each trailing byte mixed alone; a NULL input yields the seed,
42. The bucket is ``|h| mod n`` with the absolute value taken on 64 bits so
that the minimum int neither overflows nor turns negative. It is a pure
function of the key, so splits do not depend on order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key: Column | str) -> Column:
    """Signed 32-bit Murmur3 hash of the key, Spark's ``hash``."""
    return F.hash(F.col(key) if isinstance(key, str) else key)


def hash_bucket(key: Column | str, buckets: int = 1000) -> Column:
    """``|hash(key)| mod buckets`` as an int in ``[0, buckets)``."""
    return (F.abs(key_hash(key).cast("long")) % F.lit(buckets)).cast("int")
