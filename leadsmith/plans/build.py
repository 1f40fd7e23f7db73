"""Whole runs over captured pages: the capture stage, enrichment, cleaning and the full build.

``build_leads`` handles every pending unit in one plan::

    listing_pages -- pending units -- parse -- latest capture -- page chain -- cards -----------+
    detail_pages  -- scan + parse -- latest per stripped url ---------------------------- legal join
    search_pages  -- parse -- latest per key --+                                            |
    company_pages -- parse -- officers --------+-- lookup table ------------------ officer join
                                                                                            |
                              ledger outcomes <-- unit gate <-- written clean table <-- cleaning
                                                                        |
                                                                publish per unit

The cleaned table is written once to the run folder (a lineage cut that survives executor loss);
publishing, the unit gate and the returned rows all read it instead of re-parsing pages.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.operators import cleaning, ledger, legal, listings, officers
from leadsmith.plans.parsed import parse, parsed_table
from leadsmith.profile import DEFAULT_PROFILE, LEAD_FIELDS, RAW_FIELDS, SiteProfile
from leadsmith.session import write_through
from leadsmith.sources import lists, pages, store
from leadsmith.sources.ledger_snapshots import recent_records

log = logging.getLogger(__name__)

UNIT = ["dept", "sector_slug"]
ROW_KEY = UNIT + ["page_no", "card_pos"]
BUILD_COLUMNS = ["dept", "sector", "sector_slug", "page_no", "card_pos"] + list(LEAD_FIELDS)


@dataclass
class Captures:
    """The captured-page tables and run-state tables one run reads.

    The page tables hold pages as captured, or the rows that ``parsed.parse`` makes of them.
    """

    listing: DataFrame
    detail: DataFrame
    search: DataFrame
    company: DataFrame
    dept_lines: DataFrame
    sector_lines: DataFrame
    ledger_events: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, ledger_paths=(), parsed: str | None = None,
                    snapshots: str | None = None) -> "Captures":
        """Tables named ``<name>.parquet`` inside ``root``; extra ledger tables are appended records.

        With ``parsed``, a folder that keeps parsed pages between runs, only new page files are parsed.  With
        ``snapshots``, a folder of ledger snapshots, only record files newer than the last one are read.
        """
        def read(kind: str) -> DataFrame:
            return parsed_table(spark, root, kind, parsed) if parsed else pages.read_table(spark, root, kind)

        events = ledger.read_ledger_table(spark, pages.table_path(root, "ledger_events"))
        if snapshots:
            events = recent_records(events, snapshots)
        for p in ledger_paths:
            events = events.unionByName(ledger.read_ledger_table(spark, p))
        return cls(
            listing=read("listing"), detail=read("detail"), search=read("search"), company=read("company"),
            dept_lines=lists.read_line_table(spark, pages.table_path(root, "dept_lines"), "int"),
            sector_lines=lists.read_line_table(spark, pages.table_path(root, "sector_lines"), "long"),
            ledger_events=events,
        )

    @classmethod
    def lookup_pages(cls, spark: SparkSession, root: str) -> "Captures":
        """Only the detail, search and company pages: what enriching existing lead files reads."""
        return cls(
            listing=None,
            detail=pages.read_table(spark, root, "detail"),
            search=pages.read_table(spark, root, "search"),
            company=pages.read_table(spark, root, "company"),
            dept_lines=None, sector_lines=None, ledger_events=None,
        )


# ---------------------------------------------------------------------------------------------
# Units

def grid(c: Captures) -> DataFrame:
    # The department list is checked for emptiness by the grid itself, in the same job that reads it.
    return ledger.work_grid(lists.read_departments(c.dept_lines, check=False), lists.read_sectors(c.sector_lines))


def pending(c: Captures, retry_failed: bool = False) -> DataFrame:
    return ledger.pending_units(grid(c), ledger.upsert_ledger(c.ledger_events), retry_failed)


# ---------------------------------------------------------------------------------------------
# Listings

@dataclass
class ListingStage:
    parsed: DataFrame
    latest: DataFrame
    chain: DataFrame
    reach: DataFrame


def listing_stage(listing_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                  units: DataFrame | None = None) -> ListingStage:
    """Parse, choose the latest capture per page and walk each unit's page chain.

    With ``units`` only those units' pages are kept.  The join comes after the parser, so that it moves
    parsed rows and never page bodies, and the plan is the same for any number of units.  The latest captures
    and the per-unit chain are written once to the shared work folder: the chain, the reachable
    pages and the unit gate all read them, so each page is parsed exactly once.
    """
    parsed = parse(listing_pages, "listing", profile)
    if units is not None:
        parsed = parsed.join(units.select(*UNIT).distinct(), UNIT, "left_semi")
    latest = write_through(listings.latest_listing_pages(parsed), "latest-pages")
    chain = write_through(listings.unit_chain(latest, profile.blocked_streak), "unit-chain")
    reach = listings.reachable(latest, chain)
    return ListingStage(parsed, latest, chain, reach)


def scrape_listings(c: Captures, profile: SiteProfile = DEFAULT_PROFILE, retry_failed: bool = False,
                    stage: ListingStage | None = None) -> DataFrame:
    """Raw 8-field listing rows of every pending unit that is not blocked, in page and card order."""
    stage = stage or listing_stage(c.listing, profile, pending(c, retry_failed))
    rows = listings.raw_listing_rows(stage.reach, profile)
    return rows.select("dept", "sector", "sector_slug", "page_no", "card_pos", *RAW_FIELDS)


# ---------------------------------------------------------------------------------------------
# Enrichment and cleaning

def legal_table(c: Captures) -> DataFrame:
    """One row per stripped detail url with the legal fields of its latest capture."""
    return legal.latest_legal(parse(c.detail, "detail"))


def officer_table(c: Captures, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per lookup key: company url and merged officer list, written once to the work folder."""
    urls = write_through(officers.latest_company_urls(parse(c.search, "search", profile)), "company-urls")
    return write_through(officers.attach_officers(urls, parse(c.company, "company")), "officer-table")


def lookup_tables(c: Captures, profile: SiteProfile = DEFAULT_PROFILE) -> tuple[DataFrame, DataFrame]:
    """The legal fields per url and the officers per lookup key, each written once."""
    return write_through(legal_table(c), "legal-table"), officer_table(c, profile)


def enrich(raw: DataFrame, c: Captures, profile: SiteProfile = DEFAULT_PROFILE,
           lookups: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Raw leads + seven legal fields + lookup key, company url and joined officer list.

    Every page is parsed where it is read, whatever the number of leads, and only the narrow rows that the
    parsers return are joined.  The per-url and per-key lookup tables and the raw leads are written once.
    """
    raw = write_through(raw, "raw-leads")
    legal_rows, officer_rows = lookups or lookup_tables(c, profile)
    return officers.officer_enrichment(legal.legal_enrichment(raw, legal_rows), officer_rows)


def cleaned_leads(c: Captures, profile: SiteProfile = DEFAULT_PROFILE, retry_failed: bool = False,
                  stage: ListingStage | None = None) -> DataFrame:
    raw = scrape_listings(c, profile, retry_failed, stage)
    return cleaning.clean_leads(enrich(raw, c, profile), profile, keep=())


# ---------------------------------------------------------------------------------------------
# The unit gate and the full build

def unit_outcomes(units: DataFrame, stage: ListingStage, cleaned: DataFrame) -> DataFrame:
    """Status, reason, raw row count and kept row count per pending unit (first rule that holds).

    blocked -> failed/blocked/0; no card on reachable pages -> failed/no_rows/0; nothing kept ->
    failed/no_valid_rows/raw count; otherwise done with the raw count.  All inputs are one row per
    unit before the joins.
    """
    raw = stage.reach.groupBy(*UNIT).agg(F.sum("n_cards").cast("long").alias("raw"))
    kept = cleaned.groupBy(*UNIT).agg(F.count_if(F.col("reject_reason").isNull()).alias("kept"))
    o = (units.select(*UNIT).join(stage.chain.select(*UNIT, "blocked"), UNIT, "left")
         .join(raw, UNIT, "left").join(kept, UNIT, "left"))
    blocked = F.coalesce("blocked", F.lit(False))
    raw_n, kept_n = F.coalesce("raw", F.lit(0)).cast("long"), F.coalesce("kept", F.lit(0)).cast("long")
    reason = (F.when(blocked, "blocked").when(raw_n == 0, "no_rows").when(kept_n == 0, "no_valid_rows"))
    return o.select(
        *UNIT,
        F.when(reason.isNull(), "done").otherwise("failed").alias("status"),
        reason.alias("reason"),
        F.when(blocked | (raw_n == 0), F.lit(0).cast("long")).otherwise(raw_n).alias("rows"),
        F.when(blocked | (raw_n == 0), F.lit(0).cast("long")).otherwise(kept_n).alias("kept_rows"),
    )


def outcome_records(outcomes: DataFrame, events: DataFrame, ledger_path: str) -> DataFrame:
    """Ledger records for the outcomes: ``seq`` is above all recorded ones and differs from other runs' at once."""
    from leadsmith.operators.ranking import positions

    base = store.claim_numbers(outcomes.sparkSession, ledger_path, events.agg(F.max("seq")).first()[0] or 0)
    numbered = positions(outcomes.withColumn("_all", F.lit(0)), ["_all"], UNIT, name="_n").drop("_all")
    return numbered.select(
        (F.lit(base) + F.col("_n")).cast("long").alias("seq"), *UNIT, "status", "rows",
        ledger.whole_seconds(F.localtimestamp()).alias("updated_at"))


@dataclass
class BuildResult:
    leads: DataFrame        # the published (kept) rows of this run
    cleaned: DataFrame      # every lead row of this run with its reject reason
    outcomes: DataFrame     # one row per pending unit


def build_leads(spark: SparkSession, c: Captures, store_root: str, run_folder: str, ledger_path: str,
                retry_failed: bool = False, profile: SiteProfile = DEFAULT_PROFILE,
                units: DataFrame | None = None) -> BuildResult:
    """Build, publish and record every pending unit in one run.

    Skips units already done (and failed ones unless retrying), marks the others ``in_progress``, publishes
    each unit with kept rows into its own partition (only that unit is replaced), writes nothing for a unit
    without kept rows, and appends one ledger outcome per processed unit.

    All units are built together.  If that fails, each half of them is built on its own, down to the units
    that fail alone: those are recorded as ``failed`` with the reason ``error`` and null rows, and all
    others are built.  Faults that are no unit's own end the run: a missing column, or an error in the
    detail, search and company pages, which all units share and which are read once, before the units.
    """
    units = pending(c, retry_failed) if units is None else units
    units.write.mode("overwrite").parquet(f"{run_folder}/units")
    units = spark.read.parquet(f"{run_folder}/units")
    marks = units.select(*UNIT, F.lit("in_progress").alias("status"), F.lit(None).cast("long").alias("rows"))
    store.write_ledger(outcome_records(marks, c.ledger_events, ledger_path), ledger_path)
    lookups = lookup_tables(c, profile)
    return _build_or_halve(spark, c, lookups, store_root, run_folder, ledger_path, profile, units)


def _build_or_halve(spark, c, lookups, store_root, folder, ledger_path, profile, units, narrow=False) -> BuildResult:
    place = F.pmod(F.xxhash64(*UNIT), F.lit(2**53))  # exact as a double, which the median needs
    pages_read = c
    if narrow:  # a plain filter ahead of the parser keeps other units' faulty pages out
        low, high = units.agg(F.min(place), F.max(place)).first()
        pages_read = replace(c, listing=c.listing.filter(place.between(low, high)))
    try:
        return _build_together(spark, pages_read, lookups, store_root, folder, ledger_path, profile, units)
    except AnalysisException:
        raise
    except (PySparkException, Py4JJavaError) as error:
        low, middle, high = units.agg(F.min(place), F.percentile_approx(place, 0.5), F.max(place)).first()
        middle = min(middle, high - 1)
        if low == high and narrow:
            log.warning("unit failed: %s: %s", units.select(*UNIT).first(), error)
            return _record_failure(spark, c, folder, ledger_path, units)
    parts = [place <= middle, place > middle] if low < high else [F.lit(True)]
    built = [_build_or_halve(spark, c, lookups, store_root, f"{folder}/part-{k}", ledger_path, profile,
                             units.filter(part), narrow=True) for k, part in enumerate(parts)]
    return BuildResult(reduce(DataFrame.unionByName, [b.leads for b in built]),
                       reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), [b.cleaned for b in built]),
                       reduce(DataFrame.unionByName, [b.outcomes for b in built]))


def _build_together(spark, c, lookups, store_root, folder, ledger_path, profile, units) -> BuildResult:
    stage = listing_stage(c.listing, profile, units)
    raw = scrape_listings(c, profile, stage=stage)
    cleaning.clean_leads(enrich(raw, c, profile, lookups), profile).write.mode("overwrite").parquet(f"{folder}/cleaned")
    cleaned = spark.read.parquet(f"{folder}/cleaned")
    kept = cleaning.kept(cleaned)
    store.publish_leads(kept, store_root)
    outcomes = _record_outcomes(spark, c, folder, ledger_path, unit_outcomes(units, stage, cleaned))
    return BuildResult(kept.select(*BUILD_COLUMNS), cleaned, outcomes)


def _record_failure(spark, c, folder, ledger_path, units) -> BuildResult:
    outcomes = units.select(*UNIT).distinct().select(
        *UNIT, F.lit("failed").alias("status"), F.lit("error").alias("reason"),
        F.lit(None).cast("long").alias("rows"), F.lit(0).cast("long").alias("kept_rows"))
    kinds = {"page_no": "int", "card_pos": "int"}
    none = spark.createDataFrame([], ", ".join(
        f"{name} {kinds.get(name, 'string')}" for name in [*BUILD_COLUMNS, "raw_officer", "reject_reason"]))
    return BuildResult(none.select(*BUILD_COLUMNS), none,
                       _record_outcomes(spark, c, folder, ledger_path, outcomes))


def _record_outcomes(spark, c, folder, ledger_path, outcomes: DataFrame) -> DataFrame:
    outcomes.write.mode("overwrite").parquet(f"{folder}/outcomes")
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    recorded = c.ledger_events.unionByName(ledger.read_ledger_table(spark, ledger_path), allowMissingColumns=True)
    store.write_ledger(outcome_records(outcomes, recorded, ledger_path), ledger_path)
    return outcomes
