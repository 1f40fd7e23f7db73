"""Parsed pages are kept between runs: later runs parse new files only and give the same rows."""

import os
import shutil

from pyspark.sql import functions as F

from leadsmith.plans import build as B
from leadsmith.plans.parsed import parsed_table


def test_a_second_run_parses_new_files_only(spark, data_dir, tmp_path):
    source, root, kept = os.path.join(data_dir, "sf0.001"), str(tmp_path / "root"), str(tmp_path / "parsed")
    shutil.copytree(source, root)
    os.chmod(root, 0o755)
    pages = spark.read.parquet(f"{source}/listing_pages.parquet")
    os.remove(f"{root}/listing_pages.parquet")
    pages.filter("page_id % 3 = 0").write.parquet(f"{root}/listing_pages.parquet")
    first = parsed_table(spark, root, "listing", kept)
    assert first.count() == pages.filter("page_id % 3 = 0").count()

    # Pages that cannot be read any more do not matter once they are parsed.
    for name in os.listdir(f"{root}/listing_pages.parquet"):
        if name.startswith("part-"):
            open(f"{root}/listing_pages.parquet/{name}", "w").close()
    pages.filter("page_id % 3 > 0").write.mode("append").parquet(f"{root}/listing_pages.parquet")
    again = B.Captures.from_folder(spark, root, parsed=kept)
    want = B.Captures.from_folder(spark, source)
    rows = [sorted(map(tuple, B.cleaned_leads(c, retry_failed=True).select(*B.BUILD_COLUMNS, "reject_reason").collect())) for c in (again, want)]
    assert rows[0] == rows[1] and rows[0]


def test_a_build_of_one_unit_reads_its_pages_only(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    parsed = parsed_table(spark, root, "listing", str(tmp_path))
    unit = parsed.select("dept", "sector_slug").first()
    units = spark.createDataFrame([unit], "dept string, sector_slug string")
    units.write.parquet(f"{tmp_path}/units")
    units = spark.read.parquet(f"{tmp_path}/units")
    found = parsed.join(units.filter(F.col("dept") == unit.dept), ["dept", "sector_slug"], "left_semi")
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == parsed.filter((F.col("dept") == unit.dept) & (F.col("sector_slug") == unit.sector_slug)).count()
