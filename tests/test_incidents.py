"""Event times, new patterns, incidents and stack traces: SQL over the tables, and cases worked by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtrawl.operators import incidents
from logtrawl.plans import incident_jobs

from .sqlcheck import compare, duck

LOGS = "log_id long, app_name string, timestamp string, log_level string, component string, message string, ingested_at timestamp_ntz"


@pytest.mark.parametrize("tables", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (incident_jobs.parse_event_times, incident_jobs.PARSE_EVENT_TIMES_SQL),
    (incident_jobs.new_problem_patterns, incident_jobs.NEW_PROBLEM_PATTERNS_SQL),
    (incident_jobs.incident_reports, incident_jobs.INCIDENT_REPORTS_SQL),
])
def test_jobs_equal_their_sql(request, spark, tables, job, sql):
    folder = request.getfixturevalue(tables)
    compare(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("text, loaded, want", [
    ("2026-02-03 04:05:06", "2026-02-04", "2026-02-03 04:05:06"),
    ("2026-02-03T04:05:06,", "2026-02-04", "2026-02-03 04:05:06"),
    ("2026-02-03T04:05:06.7", "2026-02-04", "2026-02-03 04:05:06.7"),
    ("2026-02-03 04:05:06,123456789", "2026-02-04", "2026-02-03 04:05:06.123456"),
    ("2026-02-30 04:05:06", "2026-02-04", None),
    ("2026-02-03 24:00:00", "2026-02-04", None),
    ("2026-02-03 04:05:60", "2026-02-04", None),
    ("0000-01-01 00:00:00", "2026-02-04", None),
    ("2026-02-03  04:05:06", "2026-02-04", None),
    ("2026-02-03 04:05:06\n", "2026-02-04", None),
    ("Dec 31 23:59:59", "2026-01-01", "2025-12-31 23:59:59"),
    ("Jan 1 00:00:01", "2025-12-31 23:00:00", "2026-01-01 00:00:01"),
    ("Jan 2 23:00:00", "2026-01-01 23:00:00", "2026-01-02 23:00:00"),
    ("Jan 2 23:00:01", "2026-01-01 23:00:00", "2025-01-02 23:00:01"),
    ("Feb 29 12:00:00", "2026-02-04", "2024-02-29 12:00:00"),
    ("Feb 29 12:00:00", "1903-05-01", "1896-02-29 12:00:00"),
    ("Feb 30 12:00:00", "2026-02-04", None),
    ("Feb 3 12:00:00", "2026-02-04", "2026-02-03 12:00:00"),
    ("Feb 03 12:00:00", "2026-02-04", "2026-02-03 12:00:00"),
    ("feb 3 12:00:00", "2026-02-04", None),
    ("Feb  3 12:00:00", "2026-02-04", None),
    ("Feb 0 12:00:00", "2026-02-04", None),
    ("unknown", "2026-02-04", None),
    ("", "2026-02-04", None),
    (None, "2026-02-04", None),
])
def test_event_time(spark, text, loaded, want):
    row = spark.createDataFrame([(text, loaded)], "t string, loaded string").select(F.col("t"), F.col("loaded").cast("timestamp_ntz"))
    got = row.select(incidents.event_time("t", "loaded").cast("string")).first()[0]
    assert got == want


def test_incidents_end_after_a_quiet_quarter_of_an_hour(spark):
    start = dt.datetime(2026, 2, 1, 23, 50)
    # Minutes after the start, level, component, message; the third follows exactly 15 minutes after the second.
    lines = [
        (0, "ERROR", "db", "timeout after 5 s"), (0.5, "WARN", None, "crash 1"), (15.5, "error", "api", "timeout after 17 s"),
        (30.51, "INFO", "api", "crash"), (31, "INFO", "web", "all is well"), (500, "WARN", None, "disk corrupt"),
    ]
    rows = [
        (i, "depot", str(start + dt.timedelta(minutes=m)), level, part, text, start + dt.timedelta(days=2))
        for i, (m, level, part, text) in enumerate(lines)
    ]
    rows.append((99, "depot", "unknown", "ERROR", "db", "timeout", start))
    timed = incidents.timed_problems(spark.createDataFrame(rows, LOGS).repartition(3))
    got = [tuple(r)[3:] for r in incidents.incident_reports(timed).orderBy("started_at").collect()]
    assert got == [
        (3, 1, 1, "HIGH", "db, api", "timeout after # s"), (1, 0, 0, "LOW", "api", "crash"), (1, 0, 1, "LOW", "", "disk corrupt"),
    ]
