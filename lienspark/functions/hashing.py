"""Repeatable pseudo-random numbers derived from row keys.

``sample`` and ``randomSplit`` depend on how rows are partitioned, so reruns
after a repartition or on another cluster can disagree.  Hashing the key with
a purpose and a seed instead gives a uniform value in [0, 1) that every copy
of a loan shares, that any SQL engine with ``md5`` can reproduce, and that is
independent between purposes (splitting, balancing, folds).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(purpose: str, seed: int, *keys: str | Column) -> Column:
    """Uniform double in [0, 1): first 8 hex digits of md5('purpose:seed:key1:key2...') / 2^32."""
    parts = [F.lit(purpose), F.lit(str(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
