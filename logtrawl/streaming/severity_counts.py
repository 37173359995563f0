"""Running per-app severity counts of the shipped lines, kept by a stream.

The stream follows the table of new lines (``streaming.new_lines``), keeps only
the lines the store would keep, grades each by its parsed message and updates a
stateful count per (app, severity), which is all the state it has. Each
micro-batch writes the small result table whole (complete output mode) as a new
version keyed by its batch id, so a retried batch rewrites its own version and
readers always see a complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtrawl.functions import exprs as X
from logtrawl.operators.store import path_exists
from logtrawl.plans.feed_jobs import FEED_SCHEMA, unlabelled
from logtrawl.streaming.common import BATCH_COLUMN, read_stream, write_batch

COUNTS_SCHEMA = "app_name string, severity string, severity_rank int, line_count long"


def severity_counts(lines: DataFrame) -> DataFrame:
    """Counts per app and grade of stored (labelled, non-blank) lines."""
    kept = lines.filter(~unlabelled() & ~X.is_blank("raw_line"))
    sev, rank = X.severity(X.message_body("raw_line"))
    return kept.groupBy("app_name", sev.alias("severity"), rank.alias("severity_rank")).agg(
        F.count(F.lit(1)).alias("line_count")
    )


def start_severity_counts(
    spark: SparkSession,
    lines_path: str,
    counts_path: str,
    checkpoint: str,
    trigger_every: str | None = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the counting stream; ``trigger_every=None`` catches up once and stops."""
    counts = severity_counts(read_stream(spark, lines_path, FEED_SCHEMA, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts_path, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger_every) if trigger_every else writer.trigger(availableNow=True)
    return writer.start()


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The latest published counts (empty before the first batch)."""
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    versions = spark.read.schema(f"{COUNTS_SCHEMA}, {BATCH_COLUMN} long").parquet(counts_path)
    newest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    return versions.filter(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)
