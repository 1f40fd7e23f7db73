"""Properties over many generated values: slugs are idempotent, stripping is idempotent, phone
normalization only ever keeps digits, and results do not depend on how the input is partitioned."""

import random

from pyspark.sql import functions as F

from leadsmith import functions as LF
from leadsmith.operators import cleaning

ALPHABET = list("abcXYZéÉàçñß019_-/ #&'.,;") + ["\u00a0", "\t", "\n", "\u2003", "日", "Ω"]


def _texts(n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 24))) for _ in range(n)]


def test_slug_and_strip_are_idempotent(spark):
    df = spark.createDataFrame([(t,) for t in _texts(600, 11)], "t string")
    once = df.select("t", LF.slugify("t").alias("s"), LF.ustrip("t").alias("u"))
    twice = once.select("s", LF.slugify("s").alias("s2"), "u", LF.ustrip("u").alias("u2"))
    bad = twice.filter((F.col("s") != F.col("s2")) | (F.col("u") != F.col("u2"))).collect()
    assert bad == []
    assert once.filter((F.col("s") == "") | F.col("s").rlike(r"^_|_$|__")).count() == 0


def test_phone_keeps_only_digits_or_nothing(spark):
    rnd = random.Random(5)
    values = ["".join(rnd.choice("0123456789 .-()+Tél:/h\u00a0") for _ in range(rnd.randint(0, 30))) for _ in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(LF.normalize_phone("v").alias("p"))
    assert df.filter((F.col("p") != "") & ~F.col("p").rlike(r"^[0-9]{8,}$")).count() == 0


def test_cleaning_does_not_depend_on_partitioning(spark):
    rnd = random.Random(9)
    names = ["Hugo Valtier", "Dirigeant Léna Riga", "SARL Exemple ; Ana Brun", "", "MARTIN Claire\nVoir plus"]
    rows = [("75", "boulangerie", p, c, rnd.choice(["04 93 00 00 01", "", "+33 1 40 00 00 02", "12"]), rnd.choice(names))
            for p in range(1, 30) for c in range(20)]
    df = spark.createDataFrame(rows, "dept string, sector_slug string, page_no int, card_pos int, phone string, officer string")
    one = cleaning.cleaning_funnel(cleaning.clean_leads(df.repartition(1))).collect()
    many = cleaning.cleaning_funnel(cleaning.clean_leads(df.repartition(7, "card_pos"))).collect()
    assert one == many
    assert one[0]["total"] == one[0]["no_phone"] + one[0]["no_officer"] + one[0]["kept"] == len(rows)
