"""Changes of the contact list equal the difference of two lists, each made from its own captures."""

import os
import shutil
from datetime import datetime

from leadsmith.plans import jobs

SINCE = "2026-06-01 00:00:00"


def test_changes_are_the_difference_of_two_lists(spark, data_dir, tmp_path):
    root, early = os.path.join(data_dir, "sf0.01"), str(tmp_path / "early")
    shutil.copytree(root, early)
    os.chmod(early, 0o755)
    for table in ("listing_pages", "detail_pages", "search_pages", "company_pages"):
        os.remove(f"{early}/{table}.parquet")
        spark.read.parquet(f"{root}/{table}.parquet").filter(f"fetched_at <= timestamp_ntz '{SINCE}'").write.parquet(f"{early}/{table}.parquet")
    old, new = ({r.company_id: r for r in jobs.company_contacts(spark, folder).collect()} for folder in (early, root))
    want = []
    for company in old.keys() | new.keys():
        a, b = old.get(company), new.get(company)
        lists = [sorted(set(getattr(x, c) if x else []) - set(getattr(y, c) if y else []))
                 for c in ("phones", "officers") for x, y in ((b, a), (a, b))]
        if not a or not b or any(lists):
            want.append((company, "new" if not a else "changed" if b else "gone", (b or a).name, *lists))
    got = [tuple(r) for r in jobs.contact_changes(spark, root, SINCE).collect()]
    assert sorted(got) == sorted(want) and want


def test_nothing_changes_after_the_last_capture(spark, data_dir):
    assert jobs.contact_changes(spark, os.path.join(data_dir, "sf0.001"), str(datetime(2100, 1, 1))).isEmpty()
