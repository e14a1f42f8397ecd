"""Digests of row multisets, which tell whether two tables hold the same rows without comparing them.

A digest adds up hashes of single rows. So the order of rows does not matter, repeats
count, and digests of parts add up to the digest of the whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIGEST = ("rows", "digest_a", "digest_b")


def row_hash(frame: DataFrame, columns: Sequence[str], seed: int = 1) -> Column:
    """A hash of the values in ``columns``; a null is told from every other value, and from one next to it."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    # Adding 0 makes one value of both zeros.
    values = [F.col(c) + 0.0 if isinstance(frame.schema[c].dataType, (T.DoubleType, T.FloatType)) else F.col(c) for c in columns]
    return F.xxhash64(F.lit(seed), nulls, *values)


def multiset_digests(frame: DataFrame, keys: dict[str, Column], columns: Sequence[str]) -> DataFrame:
    """Number of rows and two digests of ``columns`` per group of ``keys``."""
    hashed = frame.select(*[c.alias(name) for name, c in keys.items()], *[row_hash(frame, columns, seed).cast("decimal(20,0)").alias(f"hash_{seed}") for seed in (1, 2)])
    return hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.sum("hash_1").alias("digest_a"), F.sum("hash_2").alias("digest_b"))


def compare_digests(first: DataFrame, second: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All groups of both, with ``first_rows``, ``second_rows`` (0 if absent) and whether their rows ``differ``."""
    a, b = (x.select(*[F.col(k).alias(f"{side}_{k}") for k in keys], *[F.col(c).alias(f"{side}_{c}") for c in DIGEST]) for side, x in (("a", first), ("b", second)))
    same_group = [F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}")) for k in keys]
    equal = [F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in DIGEST]
    present = F.col("a_rows").isNotNull()
    return a.join(b, same_group, "full").select(
        *[F.when(present, F.col(f"a_{k}")).otherwise(F.col(f"b_{k}")).alias(k) for k in keys],
        F.coalesce("a_rows", F.lit(0)).alias("first_rows"), F.coalesce("b_rows", F.lit(0)).alias("second_rows"),
        (~(equal[0] & equal[1] & equal[2])).alias("differ"))
