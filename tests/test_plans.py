"""Plan shape: page bodies never travel through a key shuffle, cleaning runs without Python workers,
and filters on the scanned tables reach the parquet reader."""

import os

from pyspark.sql import functions as F

from leadsmith.operators import cleaning
from leadsmith.plans import build as B


def _nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))


def _physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    return plan


def _key_exchanges_with_html(df):
    found = []
    for node in _nodes(_physical(df)):
        if node.nodeName().startswith("Exchange"):
            partitioning = node.outputPartitioning().toString()
            names = [node.output().apply(i).name() for i in range(node.output().size())]
            if "html" in names and not partitioning.startswith("RoundRobin"):
                found.append(partitioning)
    return found


def test_no_page_body_in_key_shuffles(spark, data_dir):
    c = B.Captures.from_folder(spark, os.path.join(data_dir, "sf0.01"))
    cleaned = B.cleaned_leads(c, retry_failed=True)
    assert _key_exchanges_with_html(cleaned) == []
    officers = B.officer_table(c)
    assert _key_exchanges_with_html(officers) == []


def test_cleaning_needs_no_python(spark):
    # Made-up lead row.
    leads = spark.createDataFrame(
        [("75", "boulangerie", 1, 0, " +33 4 93 00 00 01 ", "Dirigeant ; Hugo Valtier")],
        "dept string, sector_slug string, page_no int, card_pos int, phone string, officer string")
    plan = _physical(cleaning.clean_leads(leads))
    names = {n.nodeName() for n in _nodes(plan)}
    assert not any("Python" in n or "Arrow" in n for n in names), names
    row = cleaning.clean_leads(leads).first()
    assert (row["phone"], row["officer"], row["reject_reason"]) == ("0493000001", "Hugo Valtier", None)


def test_ledger_filter_reaches_the_scan(spark, data_dir):
    from leadsmith.operators import ledger

    events = ledger.read_ledger_table(spark, os.path.join(data_dir, "sf0.01", "ledger_events.parquet"))
    df = events.filter(F.col("dept") == "75").select("seq", "status")
    scans = [n for n in _nodes(_physical(df)) if "Scan" in n.nodeName()]
    scan = scans[0]
    assert "EqualTo(dept,75)" in scan.toString()
    assert sorted(scan.output().apply(i).name() for i in range(scan.output().size())) == ["dept", "seq", "status"]
