"""Joins that handle skewed keys.

No broadcast hints are used. Spark broadcasts automatically when size statistics show that one side
is small, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on their partitioning. A join to an aggregate over the same key doesn't qualify,
    and sends the hot key to a single task. Adding the key's hash to the join key forces a dedicated
    shuffle on both sides.

    Inner joins can split either side. Other joins split only the left, so keep their right side
    unique on the join key.
    """
    key_hash = F.hash(*on)
    hashed_left = left.withColumn("_route", key_hash)
    return hashed_left.join(
        right.withColumn("_route", key_hash), ["_route", *on], how
    ).drop("_route")


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `left` rows whose key is in `right`. Either side may have duplicate keys."""
    return skew_join(left, right.select(*key).distinct(), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `left` rows whose key is not in `right`. Either side may have duplicate keys."""
    return skew_join(left, right.select(*key).distinct(), key, "left_anti")


def upsert_rows(
    existing: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `existing` by a unique key, replacing matching rows."""
    return updates.unionByName(
        existing.join(updates.select(*key), list(key), "left_anti")
    )
