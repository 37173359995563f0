"""Per-app error counts in event-time windows, kept current by a stream.

The stream follows the table of new lines (``streaming.new_lines``) and counts
per app and tumbling window of their emit time. Late lines (emitted long before
they arrive) are folded into their old window, however old it is: there is no
watermark, and the state keeps one row for every app and window. Each
micro-batch writes only the windows it changed (update mode) under its batch
id, so a retried batch replaces its own rows. Readers take the newest row of
each window; the burst report is then a batch query over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtrawl.functions import exprs as X
from logtrawl.operators.store import path_exists
from logtrawl.plans.feed_jobs import ERROR_LEVELS, FEED_SCHEMA, unlabelled
from logtrawl.streaming.common import BATCH_COLUMN, event_time, read_stream, write_batch

COUNTS_SCHEMA = "app_name string, window_start timestamp_ntz, window_end timestamp_ntz, line_count long, error_lines long"
KEYS = ("app_name", "window_start")


def window_counts(lines: DataFrame, window: str) -> DataFrame:
    """Lines and error lines per app and emit-time window of stored lines."""
    lines = lines.withColumn("_emitted", event_time("emitted_at"))
    kept = lines.filter(~unlabelled() & ~X.is_blank("raw_line")).select(
        "app_name",
        "_emitted",
        F.upper(X.level_word("raw_line")).isin(*ERROR_LEVELS).alias("_error"),
    )
    counts = kept.groupBy("app_name", F.window("_emitted", window).alias("w")).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(F.col("_error")).alias("error_lines")
    )
    return counts.select(
        "app_name",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "line_count",
        "error_lines",
    )


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The newest counts of every window (empty before the first batch)."""
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    changes = spark.read.schema(f"{COUNTS_SCHEMA}, {BATCH_COLUMN} long").parquet(counts_path)
    newest = F.max_by(F.struct("window_end", "line_count", "error_lines"), BATCH_COLUMN).alias("newest")
    return changes.groupBy(*KEYS).agg(newest).select(*KEYS, "newest.*")


def start_window_counts(
    spark: SparkSession,
    lines_path: str,
    counts_path: str,
    checkpoint: str,
    window: str = "15 minutes",
    trigger_every: str | None = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the window-count stream; ``trigger_every=None`` catches up once and stops."""
    counts = window_counts(read_stream(spark, lines_path, FEED_SCHEMA, max_files_per_trigger), window)

    def publish(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, counts_path, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger_every) if trigger_every else writer.trigger(availableNow=True)
    return writer.start()


def bursts(counts: DataFrame, min_errors: int = 3, factor: float = 3.0) -> DataFrame:
    """Windows with at least ``min_errors`` error lines and ``factor`` times the
    app's average error lines per window with lines."""
    usual = F.avg("error_lines").over(Window.partitionBy("app_name"))
    return (
        counts.withColumn("app_avg_errors", usual)
        .filter((F.col("error_lines") >= min_errors) & (F.col("error_lines") >= F.col("app_avg_errors") * factor))
        .select("app_name", "window_start", "window_end", "line_count", "error_lines", "app_avg_errors")
    )
