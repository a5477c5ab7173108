"""Streams and merges: results equal the batch reports, and restarts neither lose nor repeat rows."""

import pytest

from helpers import frame
from ledgerlens.plans import spending_reports
from ledgerlens.session import fresh_dir
from ledgerlens.sources.postings import POSTING_KEY, clean_postings
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.streaming import postings_stream as S


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _keys(df):
    return sorted(tuple(r) for r in df.select(*POSTING_KEY).collect())


def test_stream_ingest_restart(spark, folder):
    out = fresh_dir(spark, "test-stream")
    ledgers = read_table(spark, folder, "ledgers")
    path = table_path(folder, "postings")
    S.ingest_postings_stream(spark, path, ledgers, out, f"{out}/_checkpoint")
    first = _keys(spark.read.parquet(f"{out}/clean"))
    # A restart with the same checkpoint finds nothing new and writes nothing twice.
    S.ingest_postings_stream(spark, path, ledgers, out, f"{out}/_checkpoint")
    second = _keys(spark.read.parquet(f"{out}/clean"))
    expected = _keys(clean_postings(read_table(spark, folder, "postings"), ledgers))
    assert first == second == expected
    assert len(set(first)) == len(first)


def test_stream_ratios_equal_batch(spark, folder):
    out = fresh_dir(spark, "test-ratios")
    S.monthly_ratios_stream(spark, table_path(folder, "postings"), read_table(spark, folder, "prices"), out, f"{out}/_checkpoint")
    streamed = S.latest_state(spark, f"{out}/ratios", ["ledger_id", "month"]).filter("present")
    batch = spending_reports.monthly_expense_ratios(spark, folder)
    a = frame(streamed.select("ledger_id", "month", "gross", "net").collect()).sort_values(["ledger_id", "month"]).reset_index(drop=True)
    b = frame(batch.collect()).sort_values(["ledger_id", "month"]).reset_index(drop=True)
    assert a.equals(b)
