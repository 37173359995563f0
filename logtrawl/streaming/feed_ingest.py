"""Streaming ingest of the shipped line feed into the log store.

The stream follows the table of new lines (``streaming.new_lines``), so it
needs no memory of positions. Each micro-batch is one named load of the store:
unlabelled rows go to the quarantine table, parsed rows to the store with ids
from the store's ledger. A batch that is tried again after a failure finds its
load finished, or finishes it with the ids it had.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logtrawl.functions import exprs as X
from logtrawl.operators import store as ST
from logtrawl.plans.feed_jobs import FEED_SCHEMA, feed_origin, parse_feed_rows, unlabelled
from logtrawl.streaming.common import read_stream, write_batch


def start_feed_ingest(
    spark: SparkSession,
    lines_path: str,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger_every: str | None = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; ``trigger_every=None`` catches up once and stops."""
    stream = f"feed-{crc32(checkpoint.encode()):08x}"
    ST.create_store(spark, store_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(unlabelled()), quarantine_path, batch_id)
        parsed = parse_feed_rows(batch.filter(~X.is_blank("raw_line")))
        ST.append_logs(batch.sparkSession, store_path, feed_origin(parsed), f"{stream}-{batch_id}")

    lines = read_stream(spark, lines_path, FEED_SCHEMA, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger_every) if trigger_every else writer.trigger(availableNow=True)
    return writer.start()
