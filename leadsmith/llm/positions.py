"""Gapless positions within groups, without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_start(rows: DataFrame, group: list[str], block: Column, order: list[str], amount: Column | int,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows that stand before this one in its group.

    Rows stand in order of ``block``, then of ``order``, which must tell a block's rows apart.  Only the
    rows of one block meet in a task; the groups' block sums, a small table, give each block its start.
    ``rows`` is read twice, so it must give the same rows each time (a written table does).
    """
    amount = F.lit(amount) if isinstance(amount, int) else amount
    keyed = rows.withColumns({"_block": block, "_amount": amount.cast("long")})
    sums = keyed.groupBy(*group, "_block").agg(F.sum("_amount").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_block").alias("_b"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = keyed.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    same = F.col("_block") == F.col("_b")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (numbered.join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_block", "_amount", "_within", "_start", "_b", *[f"_g{i}" for i in range(len(group))]))
