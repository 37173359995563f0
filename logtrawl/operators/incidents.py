"""Serious messages of the log store over time: real times, new patterns, incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtrawl.functions import exprs as X
from logtrawl.functions import patterns as P

PROBLEM_GRADES = ("Critical", "High")
INCIDENT_GAP_MINUTES = 15
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
DATED = "^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:[,.]([0-9]*))?\\z"
YEARLESS = f"^({'|'.join(MONTHS)}) ([0-9]{{1,2}}) ([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})\\z"
LEAP_YEARS_APART = 8  # at most, as around 1900


def event_time(text: Column | str = "timestamp", loaded: Column | str = "ingested_at") -> Column:
    """The time that a stored time text means, as ``timestamp_ntz``, or null.

    ISO-like texts name the year. Syslog texts do not: they mean the latest year
    that has this date and in which the time is at most a day after the row was
    loaded, so December lines loaded in January belong to the old year and
    29 February to the last leap year.
    """
    text, loaded = (F.col(c) if isinstance(c, str) else c for c in (text, loaded))
    date, time, fraction = (F.regexp_extract(text, DATED, i) for i in (1, 2, 3))
    dated = F.concat(date, F.lit(" "), time, F.lit("."), F.rpad(F.substring(fraction, 1, 6), 6, "0")).try_cast("timestamp_ntz")

    month, day, clock = (F.regexp_extract(text, YEARLESS, i) for i in (1, 2, 3))
    latest = loaded + F.expr("INTERVAL 1 DAY")
    number = F.array_position(F.array(*map(F.lit, MONTHS)), month).cast("string")
    within = F.concat(F.lit("-"), F.lpad(number, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"), F.lit(" "), clock)

    def in_year(back: Column) -> Column:
        return F.concat(F.lpad((F.year(latest) - back).cast("string"), 4, "0"), within).try_cast("timestamp_ntz")

    years = F.transform(F.sequence(F.lit(0), F.lit(LEAP_YEARS_APART)), in_year)
    yearless = F.array_max(F.filter(years, lambda t: t <= latest))
    return F.when(text.rlike(DATED) & ~text.startswith("0000"), dated).when(text.rlike(YEARLESS), yearless)


def message_pattern(message: Column | str = "message") -> Column:
    """A message with every run of digits as one ``#``, so that repeats of one problem look alike."""
    return F.regexp_replace(message, "[0-9]+", "#")


def problems(logs: DataFrame) -> DataFrame:
    """Stored rows graded Critical or High, with their grade as ``severity``."""
    severity, _ = X.severity("message")
    return logs.withColumn("severity", severity).where(F.col("severity").isin(*PROBLEM_GRADES))


def new_problem_patterns(logs: DataFrame, recent_hours: int = 24) -> DataFrame:
    """Patterns of serious messages that an app logged only in the last hours of loads.

    All history is reduced to one row per app and pattern, counted partly in
    each task first. Those whose earliest load is recent are new.
    """
    since = logs.agg((F.max("ingested_at") - F.expr(f"INTERVAL {recent_hours} HOURS")).alias("since"))
    first = F.struct("ingested_at", "log_id")
    patterns = problems(logs).groupBy("app_name", message_pattern().alias("pattern")).agg(
        F.min("severity").alias("severity"), F.count("*").alias("row_count"), F.min(first).alias("first")
    )
    recent = patterns.where(F.col("first.ingested_at") > since.scalar())
    return recent.select(
        "app_name", "pattern", "severity", "row_count",
        F.col("first.log_id").alias("first_log_id"), F.col("first.ingested_at").alias("first_ingested_at"),
    )


def timed_problems(logs: DataFrame) -> DataFrame:
    """Serious rows with the time they were written as ``event_time``, null if unknown."""
    return problems(logs).withColumn("event_time", event_time())


def incident_reports(timed: DataFrame, gap_minutes: int = INCIDENT_GAP_MINUTES) -> DataFrame:
    """Group each app's serious rows into incidents: one row per incident, with its main facts.

    A row more than ``gap_minutes`` after the one before starts a new incident.
    Rows are first reduced to minutes, which no gap can part. Only these
    minutes are put in order per app, so an app with a large share of all rows
    costs no more than the time it covers.
    """
    minute = F.substring(F.col("event_time").cast("string"), 1, len("2026-02-01 10:30"))  # free of time zones
    rows = timed.where("event_time is not null").select(
        "app_name", minute.alias("minute"), "event_time", "log_level", "component", message_pattern().alias("pattern"),
        F.struct("event_time", "log_id").alias("place"),
    )
    key = ["app_name", "minute"]
    minutes = rows.groupBy(*key).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("row_count"),
        F.count_if(F.col("log_level") == P.INCIDENT_ERROR_LEVEL).alias("error_count"),
        F.count_if(F.col("log_level") == P.INCIDENT_WARN_LEVEL).alias("warn_count"),
    )
    by_app = Window.partitionBy("app_name").orderBy("minute")
    before = F.lag("last").over(by_app)
    starts = before.isNull() | (F.col("first") > before + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    start = F.last(F.when(F.col("starts"), F.col("first")), ignorenulls=True).over(by_app)
    minutes = minutes.withColumn("starts", starts).withColumn("started_at", start)
    of_minute, incident = minutes.select(*key, "started_at"), ["app_name", "started_at"]

    facts = minutes.groupBy(*incident).agg(
        F.max("last").alias("ended_at"), *(F.sum(c).alias(c) for c in ("row_count", "error_count", "warn_count"))
    )
    parts = rows.where("component is not null").groupBy(*key, "component").agg(F.min("place").alias("place"))
    parts = parts.join(of_minute, key).groupBy(*incident, "component").agg(F.min("place").alias("place"))
    turn = F.row_number().over(Window.partitionBy(*incident).orderBy("place"))
    parts = parts.withColumn("turn", turn).where(F.col("turn") <= P.REPORT_COMPONENTS)
    parts = parts.groupBy(*incident).agg(F.array_sort(F.collect_list(F.struct("turn", "component"))).alias("parts"))

    kinds = rows.groupBy(*key, "pattern").agg(F.count("*").alias("n"), F.min("place").alias("place"))
    kinds = kinds.join(of_minute, key).groupBy(*incident, "pattern").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
    kinds = kinds.groupBy(*incident).agg(F.min_by("pattern", F.struct(-F.col("n"), "place")).alias("top_pattern"))

    found = facts.join(parts, incident, "left").join(kinds, incident)
    return found.select(
        *incident, "ended_at", "row_count", "error_count", "warn_count",
        X.incident_grade("error_count", "warn_count").alias("grade"),
        F.coalesce(F.array_join(F.col("parts.component"), ", "), F.lit("")).alias("components"), "top_pattern",
    )
