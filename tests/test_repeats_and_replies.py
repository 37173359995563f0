"""Repeated loads, structured diagnoses and hit context: SQL over the tables, and cases worked by hand."""

import datetime as dt
import tempfile

import pytest

from logtrawl.operators import index as IX
from logtrawl.operators import store as ST
from logtrawl.operators.repeats import repeated_rows
from logtrawl.operators.replies import incomplete, structured_diagnoses
from logtrawl.operators.word_model import read_word_model
from logtrawl.plans import index_jobs, search_jobs
from logtrawl.sources.tables import read_table

from .sqlcheck import compare, duck

LOGS = "log_id long, timestamp string, log_level string, component string, message string, ingested_at timestamp_ntz, app_name string, source_file string"
DAY = dt.datetime(2026, 2, 1)


def _logs(spark, rows):
    """Rows of (id, second of the load, time text, message, source)."""
    made = [(i, t, "INFO", None, m, DAY + dt.timedelta(seconds=s, microseconds=i), "depot", f) for i, s, t, m, f in rows]
    return spark.createDataFrame(made, LOGS).repartition(3)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (index_jobs.remove_repeated_loads, index_jobs.REMOVE_REPEATED_LOADS_SQL),
    (search_jobs.hit_context, search_jobs.HIT_CONTEXT_SQL),
])
def test_jobs_equal_their_sql(request, spark, tables, job, sql):
    folder = request.getfixturevalue(tables)
    compare(job(spark, folder), duck(folder), sql)


def test_a_grown_file_loses_only_what_was_loaded_before(spark):
    rows = [
        (1, 0, "10:00", "start", "a"), (2, 0, "unknown", "frame", "a"), (3, 0, "unknown", "frame", "a"),
        # The grown file: one line more, and the frame three times.
        (4, 9, "10:00", "start", "a"), (5, 9, "unknown", "frame", "a"), (6, 9, "unknown", "frame", "a"), (7, 9, "unknown", "frame", "a"),
        (8, 9, "10:05", "stop", "a"),
        # Shares only a line without a time with the others, so it is no repeat.
        (9, 20, "unknown", "frame", "a"), (10, 20, "11:00", "start", "a"),
        # The same lines of another source stay.
        (11, 30, "10:00", "start", "b"), (12, 30, "10:00", "start", "b"), (13, 30, None, "frame", "b"),
    ]
    assert sorted(r.log_id for r in repeated_rows(_logs(spark, rows)).collect()) == [4, 6, 7]


def test_repeats_leave_the_stored_table_and_the_index(spark, sf01):
    base = tempfile.mkdtemp(prefix="repeats-")
    store, index = f"{base}/store", f"{base}/index"
    rows = [(i, 0, f"10:{i}", "disk failed", "a") for i in range(4)] + [(10 + i, 60, f"10:{i}", "disk failed", "a") for i in range(4)]
    ST.adopt_logs(spark, store, _logs(spark, rows[:4]), "first")
    ST.adopt_logs(spark, store, _logs(spark, rows[4:] + [(20, 70, "11:00", "disk failed", "b")]), "second")
    words = spark.createDataFrame([("disk", [1.0])], "word string, vector array<float>")
    IX.index_new_loads(spark, store, index, read_word_model(words))
    report = index_jobs.remove_repeated_loads_job(spark, store, index)
    assert [tuple(r) for r in report.collect()] == [("depot", "a", 4)]
    for table in (ST.read_store(spark, store), IX.read_store_index(spark, index)):
        assert sorted(r.log_id for r in table.collect()) == [0, 1, 2, 3, 20]


def test_replies_become_columns(spark):
    # Made-up replies of a model.
    replies = {
        1: ["Hello", "Root cause: disk", "is full", "SEVERITY: High", "fix steps:", "1. stop", "22.  clean", "3) check", "Impact:",
            "PREVENTION: quotas", "Root Cause: ignored", "also ignored"],
        2: ["severity: very high", "IMPACT:none", "FIX STEPS: 1. wait"],
        3: ["no field at all"],
    }
    lines = [(q, i, t) for q, own in replies.items() for i, t in enumerate(own, 1)]
    found = structured_diagnoses(spark.createDataFrame(lines, "query_id long, line_no int, line string").repartition(3)).orderBy("query_id")
    assert [tuple(r) for r in found.collect()] == [
        (1, "disk is full", "high", None, ["stop", "clean", "3) check"], "quotas"),
        (2, None, None, "none", ["wait"], None),
        (3, None, None, None, [], None),
    ]
    assert incomplete(found).count() == 3
