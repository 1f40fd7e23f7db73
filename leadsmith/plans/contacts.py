"""The contact list of all captured companies, and what changed in it since it was last delivered."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.operators import cleaning
from leadsmith.plans.build import ROW_KEY, UNIT, Captures, cleaned_leads, listing_stage
from leadsmith.plans.parsed import parse
from leadsmith.profile import DEFAULT_PROFILE, SiteProfile
from leadsmith.session import WorkTables

PLACE = ["name", "street", "postcode", "city"]


def company_contacts(c: Captures, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Each company of all captured units once, with every phone and officer that its clean leads give.

    A company is known by the first nine digits of its lookup key, so a SIREN and a SIRET that begins with it
    are one.  Its name and address come from its first lead by unit, page and card.
    """
    leads = cleaning.kept(cleaned_leads(c, profile, stage=listing_stage(c.listing, profile)))
    return leads.groupBy(F.substring("lookup_key", 1, 9).alias("company_id")).agg(
        F.min_by(F.struct(*PLACE), F.struct(*ROW_KEY)).alias("first"),
        F.sort_array(F.collect_set("phone")).alias("phones"), F.sort_array(F.collect_set("officer")).alias("officers"),
        F.count(F.lit(1)).alias("leads"), F.count_distinct(*UNIT).alias("units"),
    ).select("company_id", *[f"first.{c}" for c in PLACE], "phones", "officers", "leads", "units")


def contact_changes(c: Captures, since: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Companies that are new or gone, or have other phones or officers, since the captures up to ``since``.

    ``change`` is new, gone or changed.  A new name or address alone is no change, nor is a page captured
    again with the same content.  Every page is parsed once, for both lists.
    """
    work = WorkTables(c.listing.sparkSession, "contact-changes")
    kinds = ("listing", "detail", "search", "company")
    after = replace(c, **{kind: work.write(parse(getattr(c, kind), kind, profile), kind) for kind in kinds})
    before = replace(after, **{kind: getattr(after, kind).filter(F.col("fetched_at") <= F.lit(since).cast("timestamp_ntz")) for kind in kinds})
    old, new = (company_contacts(x, profile).select("company_id", F.struct("name", "phones", "officers").alias(side))
                for x, side in ((before, "old"), (after, "new")))

    def only(side: str, other: str, column: str):
        none = F.array().cast("array<string>")
        return F.array_except(F.coalesce(f"{side}.{column}", none), F.coalesce(f"{other}.{column}", none))

    lists = {f"{column}_{verb}": only(*sides, column) for column in ("phones", "officers")
             for verb, sides in (("added", ("new", "old")), ("removed", ("old", "new")))}
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").when(
        (F.col("old.phones") != F.col("new.phones")) | (F.col("old.officers") != F.col("new.officers")), "changed")
    return old.join(new, "company_id", "full").select(
        "company_id", change.alias("change"), F.coalesce("new.name", "old.name").alias("name"),
        *[values.alias(name) for name, values in lists.items()]).filter("change is not null")
