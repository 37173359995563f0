"""Report jobs over the log store, each a function of (spark, tables_dir).

``tables_dir`` holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrawl.operators import catalog, triage
from logtrawl.operators.store import delete_sources
from logtrawl.sources.tables import read_table

RECENT_APP = "checkout"


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parsed_logs")


def recent_logs(spark: SparkSession, tables_dir: str, app_name: str = RECENT_APP) -> DataFrame:
    """The ten most recently loaded rows of one app."""
    return catalog.recent_logs(_logs(spark, tables_dir), app_name)


def recent_logs_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.recent_logs_per_app(_logs(spark, tables_dir))


def source_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.source_inventory(_logs(spark, tables_dir))


def deletion_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.deletion_preview(_logs(spark, tables_dir), read_table(spark, tables_dir, "delete_requests"))


def list_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.list_apps(_logs(spark, tables_dir))


def severity_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.severity_by_app(_logs(spark, tables_dir))


def level_counts_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.level_counts_by_app(_logs(spark, tables_dir))


def top_components_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.top_components_by_app(_logs(spark, tables_dir))


def parse_quality_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.parse_quality_by_app(_logs(spark, tables_dir))


def incident_severity_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.incident_severity_by_app(_logs(spark, tables_dir))


def duplicate_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.duplicate_load_report(_logs(spark, tables_dir))


def approx_distinct_messages_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.approx_distinct_messages_by_app(_logs(spark, tables_dir))


def hourly_severity_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per app, load hour and severity grade."""
    return catalog.hourly_severity(_logs(spark, tables_dir))


def repeated_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches repeated with the same folded text and filters."""
    return catalog.repeated_searches(read_table(spark, tables_dir, "search_requests"))


def classify_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity grade of every stored row."""
    logs = _logs(spark, tables_dir).select("log_id", "message")
    return triage.classify_severity(logs).select("log_id", "severity", "severity_rank")


def delete_sources_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows that survive the delete requests (no side effects)."""
    return delete_sources(_logs(spark, tables_dir), read_table(spark, tables_dir, "delete_requests"))


def search_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    from logtrawl.operators.search import search_corpus as corpus

    return corpus(_logs(spark, tables_dir))


def index_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ways the message vectors disagree with the store, in one row.

    One full outer join of store rows and vectors by log_id, then one global
    aggregate of conditional counts.
    """
    logs = _logs(spark, tables_dir).select("log_id", F.col("message").isNull().alias("_null_msg"), F.lit(True).alias("_in_store"))
    vec = read_table(spark, tables_dir, "message_vectors").select(
        "log_id",
        F.lit(True).alias("_has_vec"),
        F.col("embedding").isNull().alias("_null_vec"),
        F.forall(F.col("embedding"), lambda x: x == F.lit(0.0)).alias("_zero_vec"),
    )
    j = logs.join(vec, "log_id", "full_outer")
    c = F.col
    return j.agg(
        F.count_if(c("_in_store") & ~c("_null_msg") & c("_has_vec").isNull()).alias("missing_vectors"),
        F.count_if(c("_has_vec") & c("_in_store").isNull()).alias("stale_vectors"),
        F.count_if(c("_has_vec") & c("_null_vec")).alias("null_vectors"),
        F.count_if(c("_has_vec") & ~c("_null_vec") & c("_zero_vec")).alias("zero_vectors"),
        F.count_if(c("_has_vec") & c("_in_store") & c("_null_msg")).alias("vectors_for_null_messages"),
    )


def index_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, how far embedding lags loading against the one-minute target."""
    from logtrawl.functions.exprs import seconds_between

    logs = _logs(spark, tables_dir).filter(F.col("message").isNotNull()).select("log_id", "app_name", "ingested_at")
    vec = read_table(spark, tables_dir, "message_vectors").select("log_id", "embedded_at", F.lit(True).alias("_v"))
    j = logs.join(vec, "log_id", "left").withColumn("_lag", seconds_between("embedded_at", "ingested_at"))
    return j.groupBy("app_name").agg(
        F.count_if(F.col("_v").isNotNull()).alias("searchable_rows"),
        F.count_if(F.col("_v").isNull()).alias("missing"),
        F.count_if(F.col("_lag") > 60.0).alias("over_target"),
        F.max("_lag").alias("max_lag_seconds"),
    )


# DuckDB statements that restate the reports above over the same tables, used
# by the tests as an independent check.

SEVERITY_CASE_SQL = """
CASE
  WHEN {m} LIKE '%fatal%' OR {m} LIKE '%oom%' OR {m} LIKE '%out of memory%' OR {m} LIKE '%kill%'
    OR {m} LIKE '%crash%' OR {m} LIKE '%corrupt%' THEN {critical}
  WHEN {m} LIKE '%connection refused%' OR {m} LIKE '%timeout%' OR {m} LIKE '%unreachable%'
    OR {m} LIKE '%failed to connect%' OR {m} LIKE '%broker not available%' THEN {high}
  WHEN {m} LIKE '%config%' OR {m} LIKE '%invalid%' OR {m} LIKE '%not found%' OR {m} LIKE '%missing%'
    OR {m} LIKE '%permission denied%' THEN {medium}
  ELSE {low}
END"""


def severity_case_sql(message: str = "message") -> tuple[str, str]:
    """SQL (severity, severity_rank) expressions over a message column."""
    m = f"lower(coalesce({message}, ''))"
    name = SEVERITY_CASE_SQL.format(m=m, critical="'Critical'", high="'High'", medium="'Medium'", low="'Low'")
    rank = SEVERITY_CASE_SQL.format(m=m, critical="0", high="1", medium="2", low="3")
    return name, rank


_SEV, _SEV_RANK = severity_case_sql()

RECENT_LOGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at DESC, log_id DESC) AS INTEGER) AS rank,
       log_id, app_name, timestamp, log_level, component, message
FROM parsed_logs WHERE app_name = 'checkout'
ORDER BY ingested_at DESC, log_id DESC LIMIT 10
"""

RECENT_LOGS_PER_APP_SQL = """
SELECT app_name, rank, log_id, timestamp, log_level, component, message FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY app_name ORDER BY ingested_at DESC, log_id DESC) AS INTEGER) AS rank
  FROM parsed_logs) WHERE rank <= 10
"""

SOURCE_INVENTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at DESC NULLS LAST, app_name ASC NULLS FIRST,
                               source_file ASC NULLS FIRST) AS INTEGER) AS position,
       app_name, source_file, row_count, ingested_at
FROM (SELECT app_name, source_file, count(*) AS row_count, min(ingested_at) AS ingested_at
      FROM parsed_logs GROUP BY app_name, source_file)
"""

DELETION_PREVIEW_SQL = """
WITH pairs AS (SELECT DISTINCT app_name, source_file FROM delete_requests),
inv AS (SELECT app_name, source_file, count(*) AS n FROM parsed_logs GROUP BY ALL)
SELECT (SELECT count(*) FROM pairs) AS requested_pairs,
       count(*) AS matched_sources, CAST(coalesce(sum(n), 0) AS BIGINT) AS matched_rows
FROM inv JOIN pairs USING (app_name, source_file)
"""

LIST_APPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY app_name COLLATE "C") AS INTEGER) AS position, app_name
FROM (SELECT DISTINCT app_name FROM parsed_logs WHERE app_name IS NOT NULL)
"""

SEVERITY_BY_APP_SQL = f"""
SELECT app_name, severity, CAST(severity_rank AS INTEGER) AS severity_rank, count(*) AS row_count
FROM (SELECT app_name, {_SEV} AS severity, {_SEV_RANK} AS severity_rank FROM parsed_logs)
GROUP BY ALL
"""

LEVEL_COUNTS_BY_APP_SQL = """
SELECT app_name, log_level, count(*) AS row_count FROM parsed_logs GROUP BY ALL
"""

TOP_COMPONENTS_BY_APP_SQL = """
SELECT app_name, rank, component, row_count FROM (
  SELECT app_name, component, row_count,
         CAST(row_number() OVER (PARTITION BY app_name ORDER BY row_count DESC, component COLLATE "C") AS INTEGER) AS rank
  FROM (SELECT app_name, component, count(*) AS row_count FROM parsed_logs
        WHERE component IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

PARSE_QUALITY_BY_APP_SQL = """
SELECT app_name, count(*) AS row_count,
  count(*) FILTER (WHERE timestamp = 'unknown') AS unknown_timestamps,
  count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamps,
  count(*) FILTER (WHERE component = app_name) AS app_as_component,
  count(*) FILTER (WHERE component IS NULL) AS null_components,
  count(*) FILTER (WHERE message IS NULL) AS null_messages,
  count(*) FILTER (WHERE message = '') AS empty_messages
FROM parsed_logs GROUP BY app_name
"""

INCIDENT_GRADE_SQL = """CASE WHEN error_count > 5 THEN 'CRITICAL' WHEN error_count > 0 THEN 'HIGH'
  WHEN warn_count > 5 THEN 'MEDIUM' ELSE 'LOW' END"""

INCIDENT_SEVERITY_BY_APP_SQL = f"""
SELECT app_name, row_count, error_count, warn_count, {INCIDENT_GRADE_SQL} AS grade FROM (
  SELECT app_name, count(*) AS row_count,
         count(*) FILTER (WHERE log_level = 'ERROR') AS error_count,
         count(*) FILTER (WHERE log_level = 'WARN') AS warn_count
  FROM parsed_logs GROUP BY app_name)
"""

DUPLICATE_LOAD_REPORT_SQL = """
SELECT app_name, source_file, sum(c) AS row_count, count(*) AS distinct_rows, sum(c) - count(*) AS extra_copies
FROM (SELECT app_name, source_file, timestamp, log_level, component, message, count(*) AS c
      FROM parsed_logs GROUP BY ALL)
GROUP BY app_name, source_file HAVING sum(c) > count(*)
"""

CLASSIFY_SEVERITY_SQL = f"""
SELECT log_id, {_SEV} AS severity, CAST({_SEV_RANK} AS INTEGER) AS severity_rank FROM parsed_logs
"""

DELETE_SOURCES_SQL = """
SELECT * FROM parsed_logs p WHERE NOT EXISTS (
  SELECT 1 FROM delete_requests d WHERE d.app_name = p.app_name AND d.source_file = p.source_file)
"""

SEARCH_CORPUS_SQL = """
SELECT log_id, message, app_name, log_level, component, source_file FROM parsed_logs WHERE message IS NOT NULL
"""

INDEX_CONSISTENCY_CHECK_SQL = """
SELECT
  (SELECT count(*) FROM parsed_logs p WHERE message IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM message_vectors v WHERE v.log_id = p.log_id)) AS missing_vectors,
  (SELECT count(*) FROM message_vectors v
     WHERE NOT EXISTS (SELECT 1 FROM parsed_logs p WHERE v.log_id = p.log_id)) AS stale_vectors,
  (SELECT count(*) FROM message_vectors WHERE embedding IS NULL) AS null_vectors,
  (SELECT count(*) FROM message_vectors WHERE embedding IS NOT NULL
     AND list_bool_and(list_transform(embedding, lambda x: x = 0))) AS zero_vectors,
  (SELECT count(*) FROM message_vectors v JOIN parsed_logs p USING (log_id) WHERE p.message IS NULL)
     AS vectors_for_null_messages
"""

INDEX_FRESHNESS_SQL = """
SELECT app_name,
  count(v.log_id) AS searchable_rows,
  count(*) FILTER (WHERE v.log_id IS NULL) AS missing,
  count(*) FILTER (WHERE epoch_us(v.embedded_at) - epoch_us(p.ingested_at) > 60000000) AS over_target,
  max((epoch_us(v.embedded_at) - epoch_us(p.ingested_at)) / 1e6) AS max_lag_seconds
FROM parsed_logs p LEFT JOIN message_vectors v USING (log_id)
WHERE p.message IS NOT NULL GROUP BY app_name
"""

HOURLY_SEVERITY_BY_APP_SQL = f"""
SELECT app_name, date_trunc('hour', ingested_at) AS hour, {_SEV} AS severity,
       CAST({_SEV_RANK} AS INTEGER) AS severity_rank, count(*) AS row_count
FROM parsed_logs GROUP BY ALL
"""

REPEATED_SEARCHES_SQL = """
SELECT query_text, app_name, log_level, component, count(*) AS search_count,
       arg_min(query_id, (asked_at, query_id)) AS first_query_id,
       min(asked_at) AS first_asked_at, max(asked_at) AS last_asked_at
FROM (SELECT query_id, asked_at,
             trim(regexp_replace(lower(query), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS query_text,
             nullif(app_name, '') AS app_name, nullif(log_level, '') AS log_level, nullif(component, '') AS component
      FROM search_requests)
GROUP BY ALL HAVING count(*) >= 2
"""
