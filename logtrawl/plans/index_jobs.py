"""Index jobs over the given tables, as (spark, tables_dir), plus path-based jobs.

``rebuild_search_index`` writes the whole index in one batch;
``refresh_search_index`` reaches the same index with the refresh stream; the
delete job removes requested sources from a stored log table and its index.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrawl.operators import index as IX
from logtrawl.operators import store as ST
from logtrawl.operators.repeats import repeated_rows
from logtrawl.operators.store import read_store
from logtrawl.operators.word_model import read_word_model
from logtrawl.sources.tables import read_table, run_dir, table_path
from logtrawl.streaming.index_refresh import index_without_batch, read_refreshed_index, start_index_refresh


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Keep a run report as a one-row JSON table next to the job's output."""
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report string").write.mode("overwrite").text(path)


def rebuild_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole index from the store and the message vectors."""
    base = run_dir(spark, "index-rebuild")
    report = IX.rebuild_index(
        read_table(spark, tables_dir, "parsed_logs"), read_table(spark, tables_dir, "message_vectors"), f"{base}/index"
    )
    write_report(spark, f"{base}/report", report)
    return IX.read_index(spark, f"{base}/index")


def refresh_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach the index by streaming the store through the refresh job."""
    base = run_dir(spark, "index-refresh")
    q = start_index_refresh(
        spark,
        table_path(tables_dir, "parsed_logs"),
        table_path(tables_dir, "message_vectors"),
        f"{base}/index",
        f"{base}/checkpoint",
        trigger_every=None,
    )
    q.awaitTermination()
    return index_without_batch(read_refreshed_index(spark, f"{base}/index"))


def delete_sources_job(
    spark: SparkSession, store_path: str, index_path: str | None, requests: DataFrame, report_path: str | None = None
) -> DataFrame:
    """Apply delete requests to a stored log table and its index; return the survivors."""
    store = read_store(spark, store_path)
    report = IX.delete_sources_everywhere(spark, store, store_path, index_path, requests)
    if report_path:
        write_report(spark, report_path, report)
    return read_store(spark, store_path)


def remove_repeated_loads_job(spark: SparkSession, store_path: str, index_path: str | None) -> DataFrame:
    """Remove lines that were loaded again from a store and its index; returns how many per source."""
    removed = ST.remove_rows(spark, store_path, repeated_rows(read_store(spark, store_path)))
    if index_path:
        ST.remove_rows(spark, index_path, removed)
    return removed.groupBy("app_name", "source_file").agg(F.count("*").alias("rows_removed"))


def remove_repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and index the given rows, clean both of repeated loads, and return what the store keeps."""
    base = run_dir(spark, "repeated-loads")
    store, index = f"{base}/store", f"{base}/index"
    ST.adopt_logs(spark, store, read_table(spark, tables_dir, "parsed_logs"))
    IX.index_new_loads(spark, store, index, read_word_model(read_table(spark, tables_dir, "word_vectors")))
    remove_repeated_loads_job(spark, store, index).write.parquet(f"{base}/removed")
    return read_store(spark, store)


# DuckDB statements restating the jobs, used by the tests.

REMOVE_REPEATED_LOADS_SQL = """
WITH r AS (
  SELECT *, date_trunc('second', ingested_at) AS load,
         (timestamp, log_level, component, message)::VARCHAR || coalesce(message, 'null') AS line FROM parsed_logs),
pairs AS (
  SELECT DISTINCT b.app_name, b.source_file, b.load, a.load AS earlier
  FROM r a JOIN r b USING (app_name, source_file, line) WHERE a.load < b.load AND a.timestamp <> 'unknown'),
counts AS (SELECT app_name, source_file, load, line, count(*) AS n FROM r GROUP BY ALL),
lost AS (
  SELECT c.app_name, c.source_file, c.load, c.line, max(e.n) AS lost
  FROM counts c JOIN pairs p USING (app_name, source_file, load)
  JOIN counts e ON e.app_name = c.app_name AND e.source_file = c.source_file AND e.line = c.line AND e.load = p.earlier GROUP BY ALL)
SELECT log_id, app_name, timestamp, log_level, component, message, source_file, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY app_name, source_file, load, line ORDER BY log_id DESC) AS turn FROM r)
LEFT JOIN lost USING (app_name, source_file, load, line) WHERE lost IS NULL OR turn > lost
"""

REBUILD_SEARCH_INDEX_SQL = """
SELECT p.log_id, p.message, p.app_name, p.log_level, p.component, p.source_file, v.embedding
FROM parsed_logs p JOIN message_vectors v USING (log_id)
WHERE p.message IS NOT NULL AND v.embedding IS NOT NULL
"""
