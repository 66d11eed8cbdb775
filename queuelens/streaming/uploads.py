"""Continuous staging of uploaded rows.

Upload rows arrive as Parquet files in a landing folder, in arrival order.
The jobs read them with Structured Streaming, drop re-sent copies of a file
line (the same upload id and line number), type and validate the rows with
the load's rules and keep running aggregates.  Progress and state live in
the checkpoint folder, so a stopped job resumes where it left off; every
sink is idempotent per micro-batch, so a replayed batch never doubles rows.

Copies of a line can arrive arbitrarily late, so the de-duplication state
keeps one key per distinct line without a watermark; the RocksDB state store
keeps it on local disk instead of the JVM heap.  The running aggregates keep one
row of state per (date, district) or a single row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from queuelens.operators.semantic import ATTENDED_LEVELS, CANCELLED_LEVELS
from queuelens.operators.staging import accepted_rows, quarantined_rows, stage_rows
from queuelens.session import configure
from queuelens.sources.tables import UPLOAD_CELLS

UPLOADS_SCHEMA = "upload_id bigint, line_no int, received_at timestamp, " + ", ".join(
    f"{c} string" for c in UPLOAD_CELLS
)
LINE_KEY = ["upload_id", "line_no"]


def upload_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Upload rows as they land in ``landing`` (oldest files first)."""
    configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(UPLOADS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def distinct_lines(stream: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no): re-sent copies are dropped."""
    return stream.dropDuplicates(LINE_KEY)


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_dedup(
    spark: SparkSession, landing: str, target: str, checkpoint: str, once: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each distinct line once to the Parquet table at ``target``.

    The file sink commits every micro-batch in its own log, so a restart
    neither loses nor repeats rows.
    """
    lines = distinct_lines(upload_stream(spark, landing, files_per_trigger))
    writer = lines.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, once)


def start_ingest(
    spark: SparkSession,
    landing: str,
    staging: str,
    quarantine: str,
    checkpoint: str,
    once: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stage every distinct line: accepted rows to ``staging``, rejected rows
    with their reasons to ``quarantine``.

    Each micro-batch writes its own ``batch_id=<n>`` folder in overwrite
    mode, so a batch replayed after a failure replaces its earlier output.
    Late rows are staged like any other: nothing depends on event time.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        staged = stage_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        accepted_rows(staged).write.mode("overwrite").parquet(f"{staging}/batch_id={batch_id}")
        quarantined_rows(staged).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        staged.unpersist()

    lines = distinct_lines(upload_stream(spark, landing, files_per_trigger))
    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint, once)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`start_ingest`, without its batch column."""
    return spark.read.parquet(path).drop("batch_id")


def _publish_each_batch(target: str):
    """Write each complete result to a folder of its own, so readers never find it missing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def read_result(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete result of a running aggregate."""
    results = spark.read.parquet(target)
    newest = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def start_daily_trend(
    spark: SparkSession, landing: str, target: str, checkpoint: str, once: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of accepted distinct lines per (fecha, distrito).

    No watermark: a line for an old date still counts.  The complete result
    (one row per date and district) is published after every batch; read it
    with :func:`read_result`.
    """
    rows = stage_rows(distinct_lines(upload_stream(spark, landing, files_per_trigger)))
    # Conditional counts instead of a filter, which the optimizer would push
    # into the parsing and run twice; groups of rejected rows count zero.
    counted = F.col("accepted") & F.col("fecha").isNotNull() & F.col("distrito").isNotNull()
    counts = (
        rows.groupBy("fecha", "distrito")
        .agg(F.count_if(counted).alias("tramites"))
        .where(F.col("tramites") > 0)
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(target))
    return _start(writer, checkpoint, once)


def start_semantic_kpis(
    spark: SparkSession, landing: str, target: str, checkpoint: str, once: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running attendance rate, cancellation rate and mean wait.

    The state is a single row of counters; the rates are derived from it
    when the result is written.
    """
    rows = stage_rows(distinct_lines(upload_stream(spark, landing, files_per_trigger)))
    ok = F.col("accepted")
    level = F.upper(F.col("nivel_congestion"))
    wait = F.when(ok, F.col("tiempo_espera_min").cast("double"))
    totals = rows.agg(
        F.count_if(ok).alias("total"),
        F.count_if(ok & level.isin(ATTENDED_LEVELS)).alias("attended"),
        F.count_if(ok & level.isin(CANCELLED_LEVELS)).alias("cancelled"),
        F.sum(wait).alias("wait_sum"),
        F.count(wait).alias("wait_n"),
    )
    kpis = totals.select(
        "total",
        F.try_divide(F.lit(100.0) * F.col("attended"), F.col("total")).alias("asistencia"),
        F.try_divide(F.lit(100.0) * F.col("cancelled"), F.col("total")).alias("cancelacion"),
        F.try_divide(F.col("wait_sum"), F.col("wait_n")).alias("tiempo_promedio"),
    )
    writer = kpis.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(target))
    return _start(writer, checkpoint, once)
