"""Serious stored messages over time, each job a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrawl.operators import incidents as I
from logtrawl.plans.index_jobs import write_report
from logtrawl.plans.store_reports import severity_case_sql
from logtrawl.sources.tables import read_table, run_dir


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The real time of every stored row, null where its time text means none."""
    return read_table(spark, tables_dir, "parsed_logs").select("log_id", I.event_time().alias("event_time"))


def new_problem_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds of serious messages that an app logged in the last day of loads and never before."""
    return I.new_problem_patterns(read_table(spark, tables_dir, "parsed_logs"))


def incident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app's serious rows grouped into incidents; a report counts those left out for lack of a time."""
    timed = I.timed_problems(read_table(spark, tables_dir, "parsed_logs"))
    left_out = timed.where("event_time is null").groupBy("severity").count().collect()  # at most one row a grade
    write_report(spark, f"{run_dir(spark, 'incidents')}/rows_without_time", {r["severity"]: r["count"] for r in left_out})
    return I.incident_reports(timed)


# DuckDB statements that restate the jobs, used by the tests.

_MONTHS = "['" + "', '".join(I.MONTHS) + "']"

PARSE_EVENT_TIMES_SQL = f"""
WITH parts AS (
  SELECT log_id, timestamp AS t, ingested_at + INTERVAL 1 DAY AS latest,
         regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([,.][0-9]*)?') AS dated,
         regexp_full_match(t, '({'|'.join(I.MONTHS)}) [0-9]{{1,2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AS yearless
  FROM parsed_logs)
SELECT log_id, CASE
  WHEN dated AND t NOT LIKE '0000%'
  THEN try_cast(t[1:10] || ' ' || t[12:19] || '.' || rpad(t[21:26], 6, '0') AS TIMESTAMP)
  WHEN yearless
  THEN (SELECT max(x) FROM (
          SELECT try_cast((year(latest) - back)::VARCHAR || '-' || list_position({_MONTHS}, t[1:3]) || '-'
                          || string_split(t, ' ')[2] || ' ' || string_split(t, ' ')[3] AS TIMESTAMP) AS x
          FROM range(9) r(back)) WHERE x <= latest)
  END AS event_time
FROM parts
"""

_SEVERITY, _ = severity_case_sql("message")
_PROBLEMS = f"""
  SELECT *, {_SEVERITY} AS severity, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern
  FROM parsed_logs WHERE {_SEVERITY} IN ('Critical', 'High')"""

NEW_PROBLEM_PATTERNS_SQL = f"""
SELECT app_name, pattern, any_value(severity) AS severity, count(*) AS row_count,
       arg_min(log_id, (ingested_at, log_id)) AS first_log_id, min(ingested_at) AS first_ingested_at
FROM ({_PROBLEMS}) GROUP BY app_name, pattern
HAVING min(ingested_at) > (SELECT max(ingested_at) - INTERVAL 24 HOUR FROM parsed_logs)
"""

INCIDENT_REPORTS_SQL = f"""
WITH timed AS (
  SELECT p.*, event_time FROM ({_PROBLEMS}) p JOIN ({PARSE_EVENT_TIMES_SQL}) USING (log_id) WHERE event_time IS NOT NULL),
marked AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 15 MINUTE, true) AS starts
  FROM timed WINDOW w AS (PARTITION BY app_name ORDER BY event_time, log_id)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY app_name ORDER BY event_time, log_id) AS incident FROM marked),
parts AS (
  SELECT app_name, incident, string_agg(component, ', ' ORDER BY turn) AS components FROM (
    SELECT *, row_number() OVER (PARTITION BY app_name, incident ORDER BY place) AS turn FROM (
      SELECT app_name, incident, component, min((event_time, log_id)) AS place
      FROM numbered WHERE component IS NOT NULL GROUP BY ALL)) WHERE turn <= 5 GROUP BY ALL),
kinds AS (
  SELECT app_name, incident, arg_min(pattern, (-n, place)) AS top_pattern FROM (
    SELECT app_name, incident, pattern, count(*) AS n, min((event_time, log_id)) AS place FROM numbered GROUP BY ALL) GROUP BY ALL),
facts AS (
  SELECT app_name, incident, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS row_count,
         count(*) FILTER (WHERE log_level = 'ERROR') AS error_count, count(*) FILTER (WHERE log_level = 'WARN') AS warn_count
  FROM numbered GROUP BY ALL)
SELECT app_name, started_at, ended_at, row_count, error_count, warn_count,
       CASE WHEN error_count > 5 THEN 'CRITICAL' WHEN error_count > 0 THEN 'HIGH' WHEN warn_count > 5 THEN 'MEDIUM' ELSE 'LOW' END AS grade,
       coalesce(components, '') AS components, top_pattern
FROM facts JOIN kinds USING (app_name, incident) LEFT JOIN parts USING (app_name, incident)
"""
