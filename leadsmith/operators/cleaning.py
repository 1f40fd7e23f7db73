"""Cleaning jobs: normalise phone and officer, give each lead its rejection reason, count the funnel.

Cleaning is a pure projection (no shuffle, no Python worker); the funnel is one partially
aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsmith.functions import normalize_phone, pick_officer, ustrip
from leadsmith.profile import DEFAULT_PROFILE, SiteProfile


def trim_strings(df: DataFrame, exclude=()) -> DataFrame:
    """Strip Unicode whitespace at both ends of every string column (one projection)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name not in exclude:
            cols.append(ustrip(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def clean_leads(leads: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, keep=()) -> DataFrame:
    """All fields stripped, phone normalised, officer reduced to one valid name, and a reason.

    ``reject_reason`` is ``no_phone`` when the normalised phone is empty, else ``no_officer`` when no
    valid name remains, else null (kept).  ``raw_officer`` keeps the officer text before cleaning.
    """
    with_raw = leads.withColumn("raw_officer", F.coalesce(F.col("officer"), F.lit("")))
    stripped = trim_strings(with_raw, exclude=("raw_officer",) + tuple(keep))
    out = stripped.withColumns({
        "phone": normalize_phone(F.col("phone")),
        "officer": pick_officer(F.col("officer"), profile.boilerplate, profile.excluded_words),
    })
    reason = F.when(F.col("phone") == "", F.lit("no_phone")).when(F.col("officer") == "", F.lit("no_officer"))
    return out.withColumn("reject_reason", reason)


def kept(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("reject_reason").isNull())


def funnel_columns(total_name="total"):
    total = F.count(F.lit(1))
    no_phone = F.count_if(F.col("reject_reason") == "no_phone")
    no_officer = F.count_if(F.col("reject_reason") == "no_officer")
    kept_n = F.count_if(F.col("reject_reason").isNull())
    changed = F.count_if(F.col("reject_reason").isNull()
                         & (F.substring(F.col("raw_officer"), 1, 60) != F.col("officer")))
    return [total.alias(total_name), no_phone.alias("no_phone"), no_officer.alias("no_officer"),
            kept_n.alias("kept"), changed.alias("names_changed")]


def pct(num, den):
    return F.try_divide(F.col(num) * 100.0, F.col(den)).cast("double")


def cleaning_funnel(cleaned: DataFrame, by=("dept", "sector_slug")) -> DataFrame:
    """Per group: total = no_phone + no_officer + kept, their percents, and kept names that changed."""
    agg = cleaned.groupBy(*by).agg(*funnel_columns())
    return agg.select(*by, "total", "no_phone", "no_officer", "kept",
                      pct("no_phone", "total").alias("pct_no_phone"),
                      pct("no_officer", "total").alias("pct_no_officer"),
                      pct("kept", "total").alias("pct_kept"), "names_changed")
