"""Positions within groups equal a window numbering, for frames with more than key columns."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from leadsmith.operators.ranking import positions


def test_positions_equal_row_number_with_other_columns_and_a_hot_group(spark):
    rows = spark.range(50_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 40).cast("string")).alias("g"),
        F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("other"))
    placed = positions(rows, ["g"], ["k"], num_slices=16)
    wanted = F.row_number().over(Window.partitionBy("g").orderBy("k"))
    assert placed.count() == 50_000
    assert placed.withColumn("w", wanted).filter("w <> position").isEmpty()


def test_rows_of_a_null_group_are_numbered(spark):
    rows = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "g string, k int")
    assert {(r.g, r.k, r.position) for r in positions(rows, ["g"], ["k"]).collect()} == {(None, 1, 1), (None, 2, 2), ("a", 5, 1)}
