"""Named jobs: each takes ``(spark, root)`` where ``root`` is the folder holding the captured-page and
run-state tables (``<table>.parquet``), and returns the job's result as a DataFrame.

Jobs that publish or record (build, publish, ledger exports, streams) write into a fresh run folder
under the session's shared work folder (see :mod:`leadsmith.session`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.functions import slugify, ustrip
from leadsmith.operators import cleaning, ledger, legal, listings, officers
from leadsmith.operators.ranking import positions
from leadsmith.plans import build as B
from leadsmith.plans import capture_gaps, contacts
from leadsmith.plans import files as FL
from leadsmith.profile import DEFAULT_PROFILE
from leadsmith.session import new_run_folder
from leadsmith.sources import ledger_snapshots, lists, pages, store
from leadsmith.sources.lead_files import read_lead_files as parse_lead_files

UNIT = ["dept", "sector_slug"]
KEY = UNIT + ["page_no", "card_pos"]
P = DEFAULT_PROFILE


def _captures(spark, root) -> B.Captures:
    return B.Captures.from_folder(spark, root)


def _exports(spark, root) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
                           T.StructField("body", T.StringType())])
    return spark.read.schema(schema).parquet(pages.table_path(root, "lead_exports"))


def _all_listings(spark, root) -> B.ListingStage:
    return B.listing_stage(pages.read_table(spark, root, "listing"), P)


def _parsed_cards(spark, root) -> DataFrame:
    parsed = listings.parse_listings(pages.read_table(spark, root, "listing"), P)
    return listings.explode_cards(parsed.filter("loaded"), keep=("page_id", "dept", "sector"))


# ---------------------------------------------------------------------------------------------
# Scans and lists

def read_pages(spark: SparkSession, root: str, kind: str = "listing") -> DataFrame:
    """Every capture of one page table with its fixed schema, repeats and null html included.

    ``kind`` is listing, detail, search or company.  Listing pages gain their unit slug and are
    returned without their url and html; the other kinds are returned whole.
    """
    df = pages.read_table(spark, root, kind)
    if kind == "listing":
        return df.select("page_id", "dept", "sector", "sector_slug", "page_no", "fetched_at")
    return df


def read_departments(spark: SparkSession, root: str) -> DataFrame:
    return lists.read_departments(lists.read_line_table(spark, pages.table_path(root, "dept_lines"), "int"))


def read_sectors(spark: SparkSession, root: str) -> DataFrame:
    return lists.read_sectors(lists.read_line_table(spark, pages.table_path(root, "sector_lines"), "long"))


def slugify_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sector text of the listing pages or the sector list, with its unit slug."""
    from_pages = pages.read_table(spark, root, "listing").select("sector")
    from_list = read_sectors(spark, root).select("sector")
    texts = from_pages.unionByName(from_list).distinct()
    return texts.select("sector", slugify("sector").alias("slug"))


def work_grid(spark: SparkSession, root: str) -> DataFrame:
    return B.grid(_captures(spark, root))


def upsert_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger.upsert_ledger(_captures(spark, root).ledger_events)


def ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    return ledger.ledger_summary(upsert_ledger(spark, root))


def status_board(spark: SparkSession, root: str) -> DataFrame:
    c = _captures(spark, root)
    return ledger.status_board(B.grid(c), ledger.upsert_ledger(c.ledger_events), P)


def pending_units(spark: SparkSession, root: str) -> DataFrame:
    """Units still to run, for both settings of ``retry_failed`` (the flag is a column)."""
    c = _captures(spark, root)
    g, state = B.grid(c), ledger.upsert_ledger(c.ledger_events)
    out = [ledger.pending_units(g, state, r).select(*UNIT, "sector", F.lit(r).alias("retry_failed"))
           for r in (False, True)]
    return out[0].unionByName(out[1])


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    snaps = spark.read.parquet(pages.table_path(root, "ledger_snapshots"))
    return ledger.read_ledger_snapshots(snaps)


def latest_captures(spark: SparkSession, root: str) -> DataFrame:
    """The capture later jobs use, per listing page, stripped detail url and search key."""
    lp = pages.read_table(spark, root, "listing")
    lkey = F.concat_ws("|", "dept", "sector_slug", F.col("page_no").cast("string"))
    lbest = lp.groupBy(lkey.alias("page_key")).agg(
        F.max_by(F.struct("fetched_at", F.col("html").isNull().alias("html_null")),
                 F.struct("fetched_at", "page_id")).alias("b"))
    dp = pages.read_table(spark, root, "detail")
    dbest = dp.groupBy(ustrip("url").alias("page_key")).agg(
        F.max_by(F.struct("fetched_at", F.col("html").isNull().alias("html_null")), "fetched_at").alias("b"))
    sp = pages.read_table(spark, root, "search")
    sbest = sp.groupBy(F.col("lookup_key").alias("page_key")).agg(
        F.max_by(F.struct("fetched_at", F.col("html").isNull().alias("html_null")), "fetched_at").alias("b"))
    parts = [df.select(F.lit(kind).alias("kind"), "page_key", "b.fetched_at", "b.html_null")
             for kind, df in (("listing", lbest), ("detail", dbest), ("search", sbest))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------------------------------------
# Listing pages

def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    return listings.extract_cards(listings.parse_listings(pages.read_table(spark, root, "listing"), P))


def extract_next_page(spark: SparkSession, root: str) -> DataFrame:
    return listings.extract_next_page(listings.parse_listings(pages.read_table(spark, root, "listing"), P))


def card_error_isolation(spark: SparkSession, root: str) -> DataFrame:
    """Per captured page: cards found, cards parsed and cards dropped because their parse failed."""
    parsed = listings.parse_listings(pages.read_table(spark, root, "listing"), P)
    return parsed.filter("loaded").select(
        "page_id", F.col("n_cards").alias("cards"), F.size("cards").alias("parsed"),
        F.col("card_errors").alias("dropped"))


def pick_phone(spark: SparkSession, root: str) -> DataFrame:
    c = F.col("card")
    return _parsed_cards(spark, root).select(
        "page_id", c["card_pos"].alias("card_pos"), listings.card_raw_phone(c).alias("raw_phone"),
        listings.card_phone_source(c).alias("source"))


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    from leadsmith.functions import normalize_phone

    return pick_phone(spark, root).select("page_id", "card_pos", "raw_phone",
                                          normalize_phone(F.col("raw_phone")).alias("phone"))


def resolve_detail_urls(spark: SparkSession, root: str) -> DataFrame:
    c = F.col("card")
    link = listings.card_detail_link(c, P)
    return _parsed_cards(spark, root).select("page_id", c["card_pos"].alias("card_pos"),
                                             link["detail_url"].alias("detail_url"), link["link_kind"].alias("link_kind"))


def split_addresses(spark: SparkSession, root: str) -> DataFrame:
    from leadsmith.functions import derive_department, split_address

    c = F.col("card")
    a = split_address(c["raw_address"])
    return _parsed_cards(spark, root).select(
        "page_id", c["card_pos"].alias("card_pos"), a["street"].alias("street"), a["postcode"].alias("postcode"),
        a["city"].alias("city"), derive_department(a["postcode"], F.col("dept")).alias("address_dept"))


def default_activity(spark: SparkSession, root: str) -> DataFrame:
    c = F.col("card")
    return _parsed_cards(spark, root).select(
        "page_id", c["card_pos"].alias("card_pos"), F.coalesce(c["raw_activity"], F.col("sector")).alias("activity"))


def decode_links(spark: SparkSession, root: str) -> DataFrame:
    from leadsmith.functions import decode_pjlb

    parsed = listings.parse_listings(pages.read_table(spark, root, "listing"), P, with_links=True)
    return parsed.filter("loaded").select("page_id", F.posexplode("pjlb_attrs").alias("elem_no", "attr")).select(
        "page_id", "elem_no", decode_pjlb(F.col("attr"), P.directory_base).alias("url"))


def absolutize_links(spark: SparkSession, root: str) -> DataFrame:
    from leadsmith.functions import absolutize

    parsed = listings.parse_listings(pages.read_table(spark, root, "listing"), P, with_links=True)
    return parsed.filter("loaded").select("page_id", F.posexplode("anchor_hrefs").alias("anchor_no", "href")).select(
        "page_id", "anchor_no", "href", absolutize(F.col("href"), P.directory_base).alias("url"))


def reachable_pages(spark: SparkSession, root: str) -> DataFrame:
    s = _all_listings(spark, root)
    return s.reach.select(*UNIT, "page_no", "page_id", F.coalesce("n_cards", F.lit(0)).alias("n_cards"))


def detect_blocked_units(spark: SparkSession, root: str) -> DataFrame:
    s = _all_listings(spark, root)
    return s.chain.filter(F.col("last_page") >= 1).select(*UNIT, "blocked", "blocked_at")


def unit_stop_reasons(spark: SparkSession, root: str) -> DataFrame:
    s = _all_listings(spark, root)
    return listings.unit_stop_reasons(s.latest, s.chain)


def page_coverage(spark: SparkSession, root: str) -> DataFrame:
    return listings.page_coverage(_all_listings(spark, root).reach, P)


# ---------------------------------------------------------------------------------------------
# Detail, search and company pages

def scan_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return legal.scan_identifiers(pages.read_table(spark, root, "detail"))


def extract_legal_fields(spark: SparkSession, root: str) -> DataFrame:
    return legal.extract_legal_fields(pages.read_table(spark, root, "detail"))


def derive_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    return officers.derive_lookup_keys(extract_legal_fields(spark, root), P)


def resolve_company_url(spark: SparkSession, root: str) -> DataFrame:
    return officers.resolve_company_url(pages.read_table(spark, root, "search"), P)


def _company(spark, root):
    return pages.read_table(spark, root, "company")


def extract_officers(spark: SparkSession, root: str) -> DataFrame:
    return officers.extract_officers(_company(spark, root))


def officer_sources(spark: SparkSession, root: str) -> DataFrame:
    return officers.officer_sources(_company(spark, root))


def scrub_names(spark: SparkSession, root: str) -> DataFrame:
    return officers.scrub_names(_company(spark, root))


def flag_person_names(spark: SparkSession, root: str) -> DataFrame:
    return officers.flag_person_names(extract_officers(spark, root), P)


def strip_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    return officers.strip_boilerplate_job(extract_officers(spark, root), P)


def pick_officer(spark: SparkSession, root: str) -> DataFrame:
    return officers.pick_officer_job(extract_officers(spark, root), P)


def lookup_officers(spark: SparkSession, root: str) -> DataFrame:
    return officers.lookup_officers(pages.read_table(spark, root, "search"), _company(spark, root), P)


# ---------------------------------------------------------------------------------------------
# Lead rows of pending units

def scrape_listings_rows(spark: SparkSession, root: str) -> DataFrame:
    return B.scrape_listings(_captures(spark, root), P)


def scrape_listings(spark: SparkSession, root: str) -> DataFrame:
    """Capture stage: raw rows of pending, unblocked units, saved as one BOM-marked CSV per unit."""
    rows = B.scrape_listings(_captures(spark, root), P)
    run = new_run_folder(spark, "scrape")
    rows.write.parquet(f"{run}/rows")
    saved = spark.read.parquet(f"{run}/rows")
    store.write_raw_listings(saved, f"{run}/raw_csv")
    return saved


def number_leads(spark: SparkSession, root: str) -> DataFrame:
    rows = scrape_listings_rows(spark, root)
    numbered = positions(rows, UNIT, ["page_no", "card_pos"], name="lead_no")
    label = F.when(ustrip("name") != "", F.col("name")).otherwise(
        F.concat(F.lit("Entreprise #"), F.col("lead_no").cast("string")))
    return numbered.select(*KEY, "lead_no", label.alias("label"))


def union_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Per department, its sectors' raw rows stacked in sector-list order, then page and card order."""
    c = _captures(spark, root)
    rows = B.scrape_listings(c, P)
    order = B.grid(c).select(*UNIT, "sector_pos")
    placed = positions(rows.join(order, UNIT), ["dept"], ["sector_pos", "sector_slug", "page_no", "card_pos"])
    return placed.select("dept", "position", "sector_slug", "page_no", "card_pos", "name", "detail_url")


def raw_listing_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows written per unit as BOM-marked CSV, then read back with the lead-file rules.

    A unit may span several part files; ``row_no`` numbers its records in part-file name order, then
    record order within each file.
    """
    from leadsmith.sources.lead_files import read_lead_csv_files

    rows = B.scrape_listings(_captures(spark, root), P)
    run = new_run_folder(spark, "roundtrip")
    store.write_raw_listings(rows, f"{run}/raw_csv")
    back = read_lead_csv_files(spark, f"{run}/raw_csv")
    unit = r"/dept=([^/]*)/sector_slug=([^/]*)/[^/]*$"
    located = back.select(
        F.url_decode(F.regexp_extract("path", unit, 1)).alias("dept"),
        F.url_decode(F.regexp_extract("path", unit, 2)).alias("sector_slug"),
        "path", F.col("row_no").alias("row_in_file"), "name", "phone", "detail_url")
    numbered = positions(located, UNIT, ["path", "row_in_file"], name="row_no")
    return numbered.select(*UNIT, F.col("row_no").cast("int").alias("row_no"), "name", "phone", "detail_url")


def legal_enrichment(spark: SparkSession, root: str) -> DataFrame:
    c = _captures(spark, root)
    raw = B.scrape_listings(c, P)
    rows = legal.legal_enrichment(raw, B.legal_table(c))
    return rows.select(*KEY, "detail_url", *[f for f in legal.LEGAL_FIELDS])


def legal_coverage(spark: SparkSession, root: str) -> DataFrame:
    rows = legal_enrichment(spark, root)
    agg = rows.groupBy(*UNIT).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("siret") != "").alias("with_siret"),
        F.count_if(F.col("siren") != "").alias("with_siren"),
        F.count_if((F.col("siret") != "") | (F.col("siren") != "")).alias("with_any"))
    return agg.select(*UNIT, "total", "with_siret", "with_siren", "with_any",
                      cleaning.pct("with_siret", "total").alias("pct_siret"),
                      cleaning.pct("with_siren", "total").alias("pct_siren"),
                      cleaning.pct("with_any", "total").alias("pct_any"))


def _officer_rows(spark, root) -> DataFrame:
    c = _captures(spark, root)
    return B.enrich(B.scrape_listings(c, P), c, P)


def officer_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return _officer_rows(spark, root).select(*KEY, "lookup_key", "company_url", "officer")


def officer_coverage(spark: SparkSession, root: str) -> DataFrame:
    rows = officer_enrichment(spark, root)
    agg = rows.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("total"),
                                  F.count_if(F.col("officer") != "").alias("with_officer"))
    return agg.select(*UNIT, "total", "with_officer", (F.col("total") - F.col("with_officer")).alias("without_officer"),
                      cleaning.pct("with_officer", "total").alias("pct_with"))


def clean_leads(spark: SparkSession, root: str) -> DataFrame:
    cleaned = B.cleaned_leads(_captures(spark, root), P)
    return cleaned.select(*KEY, "phone", "raw_officer", "officer", "reject_reason")


def filter_valid_phone(spark: SparkSession, root: str) -> DataFrame:
    return clean_leads(spark, root).filter(F.col("phone") != "").select(*KEY, "phone")


def filter_valid_officer(spark: SparkSession, root: str) -> DataFrame:
    return clean_leads(spark, root).filter(F.col("officer") != "").select(*KEY, "officer")


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_funnel(B.cleaned_leads(_captures(spark, root), P))


def preview_leads(spark: SparkSession, root: str) -> DataFrame:
    """The first 5 kept leads of each unit, name/phone/officer cut to 35/12/25 characters."""
    from leadsmith.operators.ranking import CLEANED_PREVIEW, preview

    n, widths = CLEANED_PREVIEW
    return preview(cleaning.kept(B.cleaned_leads(_captures(spark, root), P)), n, widths)


def preview_enriched_leads(spark: SparkSession, root: str) -> DataFrame:
    """The first 3 leads of each unit after enrichment and before cleaning, failed units included."""
    from leadsmith.operators.ranking import ENRICHED_PREVIEW, preview

    c = _captures(spark, root)
    return preview(B.enrich(B.scrape_listings(c, P, retry_failed=True), c, P), *ENRICHED_PREVIEW)


def company_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Each company of all captured units once, with every phone and officer that its clean leads give."""
    return contacts.company_contacts(_captures(spark, root), P)


def contact_changes(spark: SparkSession, root: str, since: str = "2026-06-01 00:00:00") -> DataFrame:
    """What a contact list made from the captures up to ``since`` needs to be up to date."""
    return contacts.contact_changes(_captures(spark, root), since, P)


def capture_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Every page still to be captured before all listed businesses can be full leads."""
    return capture_gaps.capture_backlog(_captures(spark, root), P)


def stale_units(spark: SparkSession, root: str) -> DataFrame:
    """Finished units that use pages captured after their outcome was recorded."""
    return capture_gaps.stale_units(_captures(spark, root), P)


# ---------------------------------------------------------------------------------------------
# Whole runs that publish

def _build(spark, root, retry_failed=False, label="build"):
    c = _captures(spark, root)
    run = new_run_folder(spark, label)
    result = B.build_leads(spark, c, f"{run}/store", run, f"{run}/ledger", retry_failed, P)
    return result, run


def build_leads(spark: SparkSession, root: str) -> DataFrame:
    result, _ = _build(spark, root)
    return result.leads


def retry_failed_leads(spark: SparkSession, root: str) -> DataFrame:
    result, _ = _build(spark, root, retry_failed=True, label="retry")
    return result.leads.select(*KEY, "name", "phone", "siren", "officer")


def unit_outcomes(spark: SparkSession, root: str) -> DataFrame:
    result, _ = _build(spark, root, label="outcomes")
    return result.outcomes


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The outcome that a retrying run records for every unit it processes."""
    result, _ = _build(spark, root, retry_failed=True, label="retry-outcomes")
    return result.outcomes


def published_inventory(spark: SparkSession, root: str) -> DataFrame:
    _, run = _build(spark, root, label="inventory")
    return store.published_inventory(store.read_store(spark, f"{run}/store"))


def department_lookup(spark: SparkSession, root: str, dept: str = "75") -> DataFrame:
    _, run = _build(spark, root, label="lookup")
    return store.department_lookup(spark, f"{run}/store", dept)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    _, run = _build(spark, root, label="published")
    return store.read_published(spark, f"{run}/store")


def publish_leads(spark: SparkSession, root: str) -> DataFrame:
    """Publish every built unit, then publish the first department's units again, plus the units whose rows
    were all rejected.

    The second publish must replace each republished unit (not add to it), leave the other departments
    alone, and write nothing for a unit without kept rows, whose earlier output (if any) stays.  Returns
    the store's row count per unit.
    """
    result, run = _build(spark, root, label="publish")
    root_store = f"{run}/store"
    kept = result.leads
    empty_unit = result.outcomes.filter(F.col("kept_rows") == 0).select(*UNIT)
    nothing = cleaning.kept(result.cleaned).join(empty_unit, UNIT, "left_semi")
    again = kept.join(kept.agg(F.min("dept").alias("dept")), "dept", "left_semi")
    store.publish_leads(again.unionByName(nothing.select(*kept.columns)), root_store)
    pub = store.read_store(spark, root_store)
    return pub.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("published_rows"))


def atomic_unit_publish(spark: SparkSession, root: str) -> DataFrame:
    """A publish that fails part-way leaves every unit exactly as it was before that publish.

    Publishes all units, then starts a second publish of the same rows in which tasks fail after
    some rows were written; the failed job's staged files are discarded.  Returns, per unit, the rows
    published first, the rows visible after the failed publish, and whether they match.
    """
    result, run = _build(spark, root, label="atomic")
    root_store = f"{run}/store"
    before = store.read_store(spark, root_store).groupBy(*UNIT).agg(F.count(F.lit(1)).alias("published_rows"))
    before.write.parquet(f"{run}/before")
    before = spark.read.parquet(f"{run}/before")
    failing = result.leads.withColumn(
        "name", F.when(F.col("card_pos") == 3, F.raise_error(F.lit("simulated stop mid-write")))
        .otherwise(F.col("name")))
    try:
        store.publish_leads(failing, root_store)
        stopped = False
    except Exception:
        stopped = True
    after = store.read_store(spark, root_store).groupBy(*UNIT).agg(F.count(F.lit(1)).alias("visible_rows"))
    return before.join(after, UNIT, "full").select(
        *UNIT, "published_rows", "visible_rows",
        (F.coalesce("published_rows", F.lit(-1)) == F.coalesce("visible_rows", F.lit(-2))).alias("intact"),
        F.lit(stopped).alias("stopped_mid_write"))


def write_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Current ledger as one nested JSON document per department; the flat rows are saved too."""
    c = _captures(spark, root)
    state = ledger.upsert_ledger(c.ledger_events)
    run = new_run_folder(spark, "ledger")
    store.write_ledger(state.select(*[f.name for f in ledger.LEDGER_SCHEMA.fields]), f"{run}/ledger")
    docs = ledger.ledger_documents(ledger.read_ledger_table(spark, f"{run}/ledger"))
    store.write_ledger_json(docs, f"{run}/ledger_json")
    return spark.read.schema("dept string, doc string").json(f"{run}/ledger_json")


# ---------------------------------------------------------------------------------------------
# Lead files

def read_lead_files(spark: SparkSession, root: str) -> DataFrame:
    recs = parse_lead_files(_exports(spark, root))
    return recs.select("file_id", "row_no", "name", "activity", "phone", "street", "postcode", "city",
                       "address_dept", "detail_url", "siret", "siren", "officer")


def trim_strings(spark: SparkSession, root: str) -> DataFrame:
    recs = cleaning.trim_strings(parse_lead_files(_exports(spark, root)))
    return recs.select("file_id", "row_no", "name", "phone", "city", "officer")


def write_stage(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "stage")
    return FL.write_stage_files(_exports(spark, root), f"{run}/stage").select(
        "file_id", "row_no", "name", "phone", "siren", "officer")


def enrich_lead_files(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "enrich")
    c = B.Captures.lookup_pages(spark, root)
    return FL.enrich_lead_files(_exports(spark, root), c, f"{run}/files", P)


def finish_lead_files(spark: SparkSession, root: str) -> DataFrame:
    """Every lead file, whatever stage it has reached, in its clean final form with its own columns."""
    run = new_run_folder(spark, "finish")
    return FL.finish_lead_files(_exports(spark, root), B.Captures.lookup_pages(spark, root), f"{run}/files", P)


def file_enrichment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per raw lead file, how many records the enrich-only run gives legal identifiers and officers."""
    return FL.enrichment_coverage(_exports(spark, root), enrich_lead_files(spark, root))


def clean_lead_files(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "clean")
    return FL.clean_lead_files(_exports(spark, root), f"{run}/files", P).leads


def file_cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    return FL.file_funnel(_exports(spark, root), P)


# ---------------------------------------------------------------------------------------------
# Streams

def snapshot_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Take a snapshot of the ledger and return each unit's state as a run that starts from it sees it."""
    ledger_path, snapshots = pages.table_path(root, "ledger_events"), new_run_folder(spark, "ledger-snapshots")
    ledger_snapshots.snapshot_ledger(spark, ledger_path, snapshots)
    return ledger.upsert_ledger(ledger_snapshots.recent_records(ledger.read_ledger_table(spark, ledger_path), snapshots))


def ledger_live_state(spark: SparkSession, root: str) -> DataFrame:
    from leadsmith.streaming.ledger_state import run_ledger_state

    run = new_run_folder(spark, "ledger-stream")
    return run_ledger_state(spark, pages.table_path(root, "ledger_events"), f"{run}/state", f"{run}/checkpoint")


def refresh_leads(spark: SparkSession, root: str) -> DataFrame:
    from leadsmith.streaming.refresh import refresh_leads as run_refresh

    run = new_run_folder(spark, "refresh")
    store_root = run_refresh(spark, root, pages.table_path(root, "unit_arrivals"), run)
    published = store.read_store(spark, store_root)
    return published.select(*B.BUILD_COLUMNS)


def announce_complete_units(spark: SparkSession, root: str) -> DataFrame:
    """Units whose results pages are complete, each announced once while the pages arrive as a stream."""
    from leadsmith.streaming import complete_units

    return complete_units.announce_complete_units(
        spark, pages.table_path(root, "listing_pages"), new_run_folder(spark, "complete-units"))
