"""Announce each unit once, as soon as its results pages are complete.

Results pages arrive in any order.  A page with cards and a next link leads on; any other page ends its unit.
A unit is complete once it has a page that ends it and all pages before that one lead on.  Per unit the state
holds how far the pages lead on without a gap, the pages beyond, and the first page that ends the unit, so it
stays small, and once a unit is announced only that fact is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leadsmith.functions import slugify
from leadsmith.operators import listings
from leadsmith.profile import DEFAULT_PROFILE, SiteProfile
from leadsmith.session import stream_source
from leadsmith.sources.pages import PAGE_SCHEMAS

UNIT = ["dept", "sector_slug"]
OUTPUT = "dept string, sector_slug string, sector string"
STATE = "reached int, beyond array<int>, last int, announced boolean"


def complete_units(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """``(dept, sector_slug, sector)`` of each unit once, from a stream of captured results pages.

    Pages without html count for nothing, and so do page numbers below 1.
    """
    def follow(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        reached, beyond, last, announced = state.get if state.exists else (1, [], None, False)
        beyond, sector = set(beyond or []), None
        for rows in arrived:
            if announced:
                continue
            sector = rows["sector"].iloc[0]
            beyond |= set(rows.loc[rows["leads_on"], "page_no"].tolist())
            ends = rows.loc[~rows["leads_on"], "page_no"]
            last = min([n for n in (last, *ends.tolist()) if n is not None], default=None)
        while reached in beyond:
            beyond.remove(reached)
            reached += 1
        if not announced and last is not None and last <= reached:
            announced, beyond = True, set()
            yield pd.DataFrame([(*key, sector)], columns=[*UNIT, "sector"])
        state.update((reached, sorted(n for n in beyond if n > reached), last, announced))

    parsed = listings.parse_listings(pages.withColumn("sector_slug", slugify("sector")), profile).filter("not html_null and page_no >= 1")
    steps = parsed.select(*UNIT, "sector", "page_no", (F.col("has_next") & (F.coalesce("n_cards", F.lit(0)) > 0)).alias("leads_on"))
    return steps.groupBy(*UNIT).applyInPandasWithState(follow, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)


def announce_complete_units(spark: SparkSession, pages_path: str, folder: str, max_files_per_trigger: int | None = None,
                            profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Handle all pages that arrived so far and return the units announced since the first call.

    Announcements and progress are kept in ``folder``: a run that stops goes on where it stopped, and no unit
    is announced twice.
    """
    source, options = stream_source(spark, pages_path)
    if max_files_per_trigger:
        options = options | {"maxFilesPerTrigger": max_files_per_trigger}
    pages = spark.readStream.schema(PAGE_SCHEMAS["listing"]).options(**options).parquet(source)
    (complete_units(pages, profile).writeStream.option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True)
     .start(f"{folder}/units").awaitTermination())
    return spark.read.schema(OUTPUT).parquet(f"{folder}/units")
