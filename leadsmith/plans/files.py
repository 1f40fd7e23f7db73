"""Runs over existing lead CSV files: write a stage, enrich-only and clean-only.

Input files are rows ``(file_id, path, body)``; every record keeps its ``file_id`` and 1-based
``row_no``.  Outputs are written partitioned by ``file_id`` with the French lead headers; a cleaned
file is written only when it keeps rows (dynamic partition overwrite leaves earlier output alone).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import normalize_phone, pick_officer, ustrip
from leadsmith.operators import cleaning, legal, officers
from leadsmith.profile import DEFAULT_PROFILE, LEAD_FIELDS, LEAD_HEADERS, LEGAL_FIELDS, SiteProfile
from leadsmith.session import write_through
from leadsmith.sources.lead_files import exports_ending, read_lead_files
from leadsmith.sources.store import CSV_WRITE

FILE_KEY = ["file_id", "row_no"]


def _write_french(rows: DataFrame, path: str, fields) -> None:
    header = dict((c, h) for h, c in LEAD_HEADERS)
    # Range slices on (file_id, row_no): a large file is written by several tasks, and its part
    # files read in name order keep record order.
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(slices, "file_id", "row_no").sortWithinPartitions("file_id", "row_no")
    out = ordered.select("file_id", *[F.coalesce(F.col(c), F.lit("")).alias(header[c]) for c in fields])
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id")
     .options(**CSV_WRITE).csv(path))


def write_stage_files(exports: DataFrame, path: str, suffix: str = "output_enriched.csv",
                      fields=LEAD_FIELDS) -> DataFrame:
    """Records of the matching files projected onto exactly ``fields`` (missing ones ``''``), saved."""
    recs = read_lead_files(exports_ending(exports, suffix))
    staged = recs.select(*FILE_KEY, *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in fields])
    _write_french(staged, path, fields)
    return staged


def with_own_columns(recs: DataFrame, added: Column) -> DataFrame:
    """Add ``header`` and ``fields``: the file's own columns in order, then the ``added`` ones it lacks.

    ``added`` is an array of lead headers.  Lead fields have their current value where the file first names
    them; all other columns keep theirs.
    """
    header = F.concat("columns", F.filter(added, lambda h: ~F.array_contains("columns", h)))
    current = F.create_map(*[x for h, c in LEAD_HEADERS for x in (F.lit(h), F.col(c))])

    def value(h: Column, i: Column) -> Column:
        lead_field = F.when(F.array_position("header", h) == i + 1, F.try_element_at(current, h))
        return F.coalesce(lead_field, F.get("cells", i), F.lit(""))

    return recs.withColumn("header", header).withColumn("fields", F.transform("header", value))


def write_with_own_columns(rows: DataFrame, path: str) -> None:
    """Write ``(file_id, row_no, header, fields)`` as one CSV file for each input file, in record order.

    A file without rows is not written, and its earlier output stays.
    """
    def line(values: str) -> Column:
        return F.array_join(F.transform(values, lambda x: F.when(
            x.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(x)), ",")

    heads = rows.groupBy("file_id").agg(F.first("header").alias("header")).select("file_id", F.lit(0).alias("row_no"), line("header").alias("value"))
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = heads.unionByName(rows.select("file_id", "row_no", line("fields").alias("value")))
    (lines.repartition(slices, "file_id").sortWithinPartitions("file_id", "row_no").select("file_id", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").text(path))


def _headers(*fields: str) -> Column:
    return F.array(*[F.lit(h) for h, c in LEAD_HEADERS if c in fields]).cast("array<string>")


def enrich_lead_files(exports: DataFrame, captures, path: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Enrich-only run: legal fields by detail link, then officers by lookup key; row count unchanged.

    Writes the enriched file (the input's columns and the legal ones) and then the final file (with the
    officer) for each input file.  Legal columns that a file has already keep their values in records without
    a detail link.
    """
    from leadsmith.plans.build import legal_table, officer_table

    recs = write_through(read_lead_files(exports_ending(exports, "input.csv"), cells=True).drop(*LEGAL_FIELDS, "officer"),
                         "input-records")
    legal_rows = write_through(legal_table(captures), "legal-table")
    with_legal = write_through(legal.legal_enrichment(recs, legal_rows, salt=FILE_KEY), "enriched-records")
    final = write_through(officers.officer_enrichment(with_legal, officer_table(captures, profile), salt=FILE_KEY), "final-records")
    linked = ustrip(F.coalesce("detail_url", F.lit(""))) != ""
    own = {c: F.when(linked, F.col(c)) for c in LEGAL_FIELDS}  # null leaves the file's own value
    enriched = with_own_columns(with_legal.withColumns({**own, "officer": F.lit(None).cast("string")}), _headers(*LEGAL_FIELDS))
    write_with_own_columns(enriched, f"{path}/output_enriched")
    write_with_own_columns(with_own_columns(final.withColumns(own), _headers(*LEGAL_FIELDS, "officer")), f"{path}/output_final")
    return final.select(*FILE_KEY, "name", "detail_url", *LEGAL_FIELDS, "officer")


def finish_lead_files(exports: DataFrame, captures, path: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Bring lead files of every stage to their clean final form: ``(file_id, row_no, header, fields)``.

    A raw file (``input.csv``) gets legal fields and officers, an enriched one (``output_enriched.csv``)
    officers, and a final one (``output_final.csv``) neither; other files give nothing.  Then all are cleaned.
    A file keeps all its columns in order and gets the missing ones behind them.  Legal fields that a raw
    file has already are replaced, but for records without a detail link.
    """
    from leadsmith.plans.build import legal_table, officer_table

    raw, enriched, final = (F.col("path").endswith(end) for end in ("input.csv", "output_enriched.csv", "output_final.csv"))
    recs = write_through(read_lead_files(exports.filter(raw | enriched | final), cells=True), "lead-records")
    own = recs.withColumns({"own": F.struct(*LEGAL_FIELDS), "own_officer": F.col("officer")}).drop(*LEGAL_FIELDS, "officer")
    found = legal.legal_enrichment(own, write_through(legal_table(captures), "legal-table"), salt=FILE_KEY)
    linked = raw & (ustrip(F.coalesce("detail_url", F.lit(""))) != "")
    found = found.withColumns({c: F.when(linked, F.col(c)).otherwise(F.col("own")[c]) for c in LEGAL_FIELDS})
    found = officers.officer_enrichment(found, officer_table(captures, profile), salt=FILE_KEY)
    found = found.withColumn("officer", F.when(final, F.col("own_officer")).otherwise(F.col("officer")))
    added = F.when(raw, _headers(*LEGAL_FIELDS, "officer")).when(enriched, _headers("officer")).otherwise(_headers())
    kept = with_own_columns(cleaning.kept(clean_file_records(found, profile)), added)
    kept = write_through(kept.select(*FILE_KEY, "header", F.transform("fields", ustrip).alias("fields")), "finished-records")
    write_with_own_columns(kept, path)
    return kept


def clean_file_records(recs: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every record stripped, phone normalised, officer reduced to one valid name, with its reason."""
    stripped = cleaning.trim_strings(recs.withColumn("raw_officer", F.col("officer")), exclude=("raw_officer",))
    out = stripped.withColumns({
        "phone": normalize_phone(F.col("phone")),
        "officer": pick_officer(F.col("officer"), profile.boilerplate, profile.excluded_words),
    })
    reason = F.when(F.col("phone") == "", F.lit("no_phone")).when(F.col("officer") == "", F.lit("no_officer"))
    return out.withColumn("reject_reason", reason)


@dataclass
class CleanedFiles:
    leads: DataFrame
    funnel: DataFrame


def file_funnel(exports: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per final lead file: total, no_phone, no_officer, kept, names_changed and pct_kept."""
    files = exports_ending(exports, "output_final.csv")
    return _funnel(files, clean_file_records(read_lead_files(files), profile))


def _funnel(files: DataFrame, cleaned: DataFrame) -> DataFrame:
    per = cleaned.groupBy("file_id").agg(*cleaning.funnel_columns())
    out = files.select("file_id").join(per, "file_id", "left").fillna(
        0, subset=["total", "no_phone", "no_officer", "kept", "names_changed"])
    return out.select("file_id", "total", "no_phone", "no_officer", "kept", "names_changed",
                      cleaning.pct("kept", "total").alias("pct_kept"))


def clean_lead_files(exports: DataFrame, path: str, profile: SiteProfile = DEFAULT_PROFILE) -> CleanedFiles:
    """Clean-only run: keep records with a usable phone and one valid officer; write kept files.

    The cleaning funnel of every file is saved as JSON lines in ``<path>_funnel``.
    """
    files = exports_ending(exports, "output_final.csv")
    cleaned = write_through(clean_file_records(read_lead_files(files), profile), "cleaned-records")
    kept = cleaning.kept(cleaned)
    _write_french(kept, path, list(LEAD_FIELDS))
    leads = kept.select(*FILE_KEY, "name", "phone", "officer", "siren", "detail_url")
    funnel = write_through(_funnel(files, cleaned), "file-funnel")
    funnel.write.mode("overwrite").json(f"{path}_funnel")
    return CleanedFiles(leads, funnel)


def enrichment_coverage(exports: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per raw lead file: how many of its ``enriched`` records have legal identifiers and an officer.

    A file without records has counts 0 and null percents.
    """
    siret, siren, officer = (F.col(c) != "" for c in ("siret", "siren", "officer"))
    counts = {"total": F.lit(True), "with_siret": siret, "with_siren": siren, "with_any": siret | siren,
              "with_officer": officer, "without_officer": ~officer}
    per = enriched.groupBy("file_id").agg(*[F.count_if(test).alias(name) for name, test in counts.items()])
    files = exports_ending(exports, "input.csv").select("file_id")
    return files.join(per, "file_id", "left").fillna(0, subset=list(counts)).select(
        "file_id", *counts, *[cleaning.pct(f"with_{c}", "total").alias(f"pct_{c}")
                              for c in ("siret", "siren", "any", "officer")])
