"""Report jobs write their tables; the refresh job replaces only changed ledgers."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.config import ReportParams
from ledgerlens.operators import quality
from ledgerlens.plans import jobs
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import SCHEMAS, LedgerTables


def test_monthly_and_fire_jobs_write(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = fresh_dir(spark, "test-jobs")
    params = ReportParams()
    jobs.monthly_dashboard(spark, folder, out, params)
    jobs.fire_report(spark, folder, out, params)
    for name in ("overview", "category_totals", "category_vs_history", "expense_listing", "monthly_ratios", "progress", "plans", "trajectory"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0, name


def _files(spark, folder, rows):
    for name, schema in SCHEMAS.items():
        data = rows if name == "ledger_files" else []
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


# Invented ledger text for the refresh test; it is made up for the test.
BODY = '2024-01-03 * "Shop" "groceries"\n  Expenses:Food  10.00 USD\n  Assets:Bank\n'


def test_refresh_replaces_only_changed(spark):
    folder = fresh_dir(spark, "test-refresh-in")
    out = fresh_dir(spark, "test-refresh-out")
    ts = dt.datetime(2024, 2, 1)
    first = [(1, "lg_a", 1, ts, "a", BODY), (2, "lg_b", 1, ts, "b", BODY)]
    _files(spark, folder, first)
    assert sorted(r.ledger_id for r in jobs.refresh_changed(spark, folder, out).collect()) == ["lg_a", "lg_b"]
    # lg_a only reorders whitespace (no change); lg_b adds a transaction.
    second = first + [
        (3, "lg_a", 2, ts, "a", BODY.replace("  10.00", "    10.00")),
        (4, "lg_b", 2, ts, "b", BODY + BODY.replace("2024-01-03", "2024-01-05")),
    ]
    _files(spark, folder, second)
    assert [r.ledger_id for r in jobs.refresh_changed(spark, folder, out).collect()] == ["lg_b"]
    per = {r.ledger_id: r.n for r in spark.read.parquet(f"{out}/postings").groupBy("ledger_id").agg(F.count("*").alias("n")).collect()}
    assert per == {"lg_a": 2, "lg_b": 4}


def _ids(rows):
    return sorted(row["ledger_id"] for row in rows.collect())


def test_refresh_compares_with_what_was_built(spark):
    folder, out = fresh_dir(spark, "test-refresh-in"), fresh_dir(spark, "test-refresh-out")
    ts = dt.datetime(2024, 2, 1)
    bad = BODY + "2024-01-04 nonsense\n2024-01-05 price EUR 1.10 USD\n"
    # Both ledgers come with several revisions at once; the newest changes nothing.
    rows = [(1, "lg_a", 1, ts, "a", bad), (2, "lg_a", 2, ts, "a", bad + "; note\n"), (3, "lg_b", 1, ts, "b", bad)]
    _files(spark, folder, rows)
    assert _ids(jobs.refresh_changed(spark, folder, out)) == ["lg_a", "lg_b"]
    assert spark.read.parquet(f"{out}/postings").count() == 4
    assert _ids(spark.read.parquet(f"{out}/load_problems")) == ["lg_a", "lg_b"]
    # A real change followed by a comment only; it also mends all problems and drops the price.
    rows += [(4, "lg_a", 3, ts, "a", BODY), (5, "lg_a", 4, ts, "a", BODY + "; only a comment\n")]
    _files(spark, folder, rows)
    assert _ids(jobs.refresh_changed(spark, folder, out)) == ["lg_a"]
    assert _ids(spark.read.parquet(f"{out}/load_problems")) == _ids(spark.read.parquet(f"{out}/prices")) == ["lg_b"]
    assert spark.read.parquet(f"{out}/postings").count() == 4
    assert _ids(jobs.refresh_changed(spark, folder, out)) == []
    assert spark.read.parquet(f"{out}/postings").count() == 4


def test_unbalanced_list_comes_from_the_raw_log(spark, data_root):
    folder, out = f"{data_root}/sf0.001", fresh_dir(spark, "test-clean")
    jobs.clean_table(spark, folder, out)
    wanted = quality.unbalanced_transactions(LedgerTables.read(spark, folder).postings)
    written = spark.read.parquet(f"{out}/unbalanced").select(wanted.columns)
    assert written.count() == wanted.count() > 0
    assert written.exceptAll(wanted).count() == 0
