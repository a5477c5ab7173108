"""Streaming jobs over the posting log and the price feed.

Each job reads its source with ``readStream`` and a declared schema, and writes with
``foreachBatch`` into a per-epoch folder of its output table. A micro-batch that is
replayed after a failure rewrites the same epoch folder, so with the checkpoint the
sink is exactly-once; a restart resumes at the first unprocessed input.

Derived tables are kept as update logs: every epoch writes the new state of the
keys it touched, and readers keep the latest epoch per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..operators import facts, spending
from ..sources.postings import POSTING_COLUMNS, POSTING_KEY, invalid_reason, with_roots
from ..sources.tables import POSTINGS, PRICES


def _epoch_path(root: str, epoch_id: int) -> str:
    return f"{root}/epoch={epoch_id:010d}"


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, a file or a glob) with a declared schema.

    A plain path is turned into an equivalent glob, which the file source accepts
    for single files as well as folders.
    """
    if not any(ch in path for ch in "*?[{"):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def seed(root: str, rows: DataFrame) -> None:
    """Create an output table with no rows (as epoch -1), so every batch can read it."""
    rows.limit(0).write.mode("overwrite").parquet(_epoch_path(root, -1))


def latest_state(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Read an update log: for each key, the row written by the latest epoch."""
    log = spark.read.parquet(root)
    w = Window.partitionBy(*keys).orderBy(F.desc("epoch"))
    return log.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "epoch")


# Clean posting ingest -------------------------------------------------------------------


def ingest_postings_stream(
    spark: SparkSession, postings_path: str, ledgers: DataFrame, out_root: str, checkpoint: str
) -> None:
    """Validate and de-duplicate the posting stream; append clean and quarantined rows.

    Copies of a key are dropped within a batch, and rows whose key an earlier batch wrote
    are left out. There is no watermark, so a file that arrives late loses no row.
    """
    stream = read_stream(spark, postings_path, POSTINGS)
    clean_root, bad_root = f"{out_root}/clean", f"{out_root}/quarantine"
    seed(clean_root, spark.createDataFrame([], POSTINGS))

    def write(batch: DataFrame, epoch_id: int) -> None:
        checked = with_roots(batch.dropDuplicates(POSTING_KEY), ledgers).withColumn("reason", invalid_reason())
        checked = checked.persist()
        try:
            seen = written_before(spark, clean_root, epoch_id)
            clean = checked.filter(F.col("reason").isNull()).select(*POSTING_COLUMNS).join(seen, POSTING_KEY, "left_anti")
            clean.write.mode("overwrite").parquet(_epoch_path(clean_root, epoch_id))
            checked.filter(F.col("reason").isNotNull()).select(*POSTING_COLUMNS, "reason").write.mode(
                "overwrite"
            ).parquet(_epoch_path(bad_root, epoch_id))
        finally:
            checked.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)


# Daily spend and monthly ratios ----------------------------------------------------------


def written_before(spark: SparkSession, root: str, epoch_id: int) -> DataFrame:
    """Posting keys written by earlier epochs; a replayed epoch does not see its own rows."""
    return spark.read.parquet(root).filter(F.col("epoch") < epoch_id).select(*POSTING_KEY)


def _new_flow_rows(batch: DataFrame, prices: DataFrame, rows_root: str, params: ReportParams, epoch_id: int) -> DataFrame:
    """The batch's expense and income rows not written before, converted at their dates."""
    seen = written_before(batch.sparkSession, rows_root, epoch_id)
    return facts.flow_facts(batch, prices, params).join(seen, POSTING_KEY, "left_anti")


def daily_spend_stream(
    spark: SparkSession, postings_path: str, prices: DataFrame, out_root: str, checkpoint: str, params: ReportParams = DEFAULT
) -> None:
    """Keep per-ledger daily expense totals current as postings stream in, late rows included.

    Each epoch stores its new converted expense rows, then rewrites the totals of the
    (ledger, date) pairs it touched from all rows stored so far.
    """
    rows_root, daily_root = f"{out_root}/rows", f"{out_root}/daily"
    seed(rows_root, facts.flow_facts(spark.createDataFrame([], POSTINGS), prices, params))
    stream = read_stream(spark, postings_path, POSTINGS).filter(F.lower("account").startswith("expenses"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        new = _new_flow_rows(batch.dropDuplicates(POSTING_KEY), prices, rows_root, params, epoch_id).persist()
        try:
            new.write.mode("overwrite").parquet(_epoch_path(rows_root, epoch_id))
            touched = new.select("ledger_id", "date").distinct()
            rows = spark.read.parquet(rows_root).join(touched, ["ledger_id", "date"], "left_semi")
            totals = rows.groupBy("ledger_id", "date").agg(
                F.sum("amount_usd").alias("expenses_usd"),
                F.sum("amount_ars").alias("expenses_ars"),
                F.countDistinct(*POSTING_KEY).alias("postings"),
            )
            totals.write.mode("overwrite").parquet(_epoch_path(daily_root, epoch_id))
        finally:
            new.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def monthly_ratios_stream(
    spark: SparkSession, postings_path: str, prices: DataFrame, out_root: str, checkpoint: str, params: ReportParams = DEFAULT
) -> None:
    """Keep monthly spend ratios current: each epoch recomputes only the months its rows touch."""
    rows_root, ratio_root = f"{out_root}/rows", f"{out_root}/ratios"
    seed(rows_root, facts.flow_facts(spark.createDataFrame([], POSTINGS), prices, params))
    acc = F.lower("account")
    stream = read_stream(spark, postings_path, POSTINGS).filter(acc.startswith("expenses") | acc.startswith("income"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        new = _new_flow_rows(batch.dropDuplicates(POSTING_KEY), prices, rows_root, params, epoch_id).persist()
        try:
            new.write.mode("overwrite").parquet(_epoch_path(rows_root, epoch_id))
            month = F.trunc("date", "month")
            touched = new.select("ledger_id", month.alias("month")).distinct()
            rows = spark.read.parquet(rows_root).withColumn("month", month).join(touched, ["ledger_id", "month"], "left_semi")
            ratios = spending.monthly_expense_ratios(rows.drop("month"), params).withColumn("present", F.lit(True))
            # A touched month without a ratio row yet (say, no income so far) is stored as absent.
            state = touched.filter(F.col("month") < F.lit(params.next_month)).join(ratios, ["ledger_id", "month"], "left")
            state.withColumn("present", F.coalesce("present", F.lit(False))).write.mode("overwrite").parquet(
                _epoch_path(ratio_root, epoch_id)
            )
        finally:
            new.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)


# Latest prices ---------------------------------------------------------------------------


def latest_prices_stream(spark: SparkSession, prices_path: str, out_root: str, checkpoint: str) -> None:
    """Keep the latest quote per series with a streaming aggregation in update mode.

    State holds one row per series; a late row with an older date never wins, since
    the aggregate keeps the greatest (date, seq).
    """
    latest = (
        read_stream(spark, prices_path, PRICES)
        .groupBy("ledger_id", "base", "quote")
        .agg(F.max_by(F.struct("date", "seq", "rate"), F.struct("date", "seq")).alias("q"))
        .select("ledger_id", "base", "quote", "q.date", "q.seq", "q.rate")
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_epoch_path(out_root, epoch_id))

    _run(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint)
