"""Row positions within groups without gathering a group into one task.

``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to one task, and a window
without ``partitionBy`` sends the whole table to one task.  Here rows are range-partitioned on
``(group, order)`` so every task holds a contiguous, balanced slice; a task numbers its slice locally
and a small table of per-slice counts (one row per slice and group) gives each slice its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.session import write_through


def positions(df: DataFrame, group_cols, order_cols, name: str = "position", num_slices: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, ordered by ``order_cols``.

    ``order_cols`` must order rows uniquely within a group.  Columns may be names or Columns with a
    sort direction.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group_cols + order_cols
    # Written once: slices computed again for the counts could have other boundaries than those of the rows.
    sliced = write_through(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                           .withColumn("_rid", F.monotonically_increasing_id())
                           .withColumn("_slice", F.spark_partition_id()), "slices")
    gnames = [g if isinstance(g, str) else None for g in group_cols]
    if None in gnames:
        raise ValueError("group columns must be given by name")
    counts = sliced.groupBy("_slice", *gnames).agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    w = Window.partitionBy(*gnames).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    offsets = offsets.select(*[F.col(c).alias(f"_{c}") for c in ["_slice", *gnames]], "_first", "_off")
    same = F.col("_slice") == F.col("__slice")
    for g in gnames:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    out = sliced.join(offsets, same)
    return out.withColumn(name, (F.col("_off") + F.col("_rid") - F.col("_first") + 1).cast("long")) \
        .select(*df.columns, name)


# Preview settings: rows per unit and display widths (characters) after cleaning and after enrichment.
CLEANED_PREVIEW = (5, {"name": 35, "phone": 12, "officer": 25})
ENRICHED_PREVIEW = (3, {"name": 40, "siret": None, "siren": None, "officer": 40})


def preview(df: DataFrame, n: int, widths: dict, group_cols=("dept", "sector_slug"),
            order_cols=("page_no", "card_pos")) -> DataFrame:
    """The first ``n`` rows of each group with the ``widths`` columns cut to that many characters (None: whole).

    A top-k per group: the rank filter over the window becomes a per-task group limit, so each map
    task keeps at most ``n`` rows per group before the shuffle and no group is gathered whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    top = df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return top.select(*group_cols, F.col("rank").cast("int").alias("rank"),
                      *[F.substring(c, 1, width).alias(c) if width else F.col(c) for c, width in widths.items()])
