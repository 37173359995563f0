"""Catalog queries over the log store: previews, inventories and per-app reports.

All of them are aggregations or per-key top-k. Aggregations use Spark's
partial (map-side) aggregation, so a hot app is pre-summed in every task before
the shuffle; per-key top-k windows get a partial ``WindowGroupLimit`` before the
shuffle for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrawl.functions import exprs as X
from logtrawl.functions import patterns as P
from logtrawl.functions.ordering import global_position

STORE_VIEW = ("log_id", "app_name", "timestamp", "log_level", "component", "message")


def recent_logs(logs: DataFrame, app_name: str, n: int = P.RECENT_ROWS) -> DataFrame:
    """The ``n`` most recently loaded rows of one app (exact name), newest first.

    Ties on load time are broken by ``log_id`` descending. The filter reaches the
    Parquet scan (and prunes partitions on a store partitioned by app).
    """
    newest = [F.col("ingested_at").desc(), F.col("log_id").desc()]
    top = logs.filter(F.col("app_name") == F.lit(app_name)).orderBy(*newest).limit(n)
    # At most n rows are left, so a single-partition window is harmless here.
    return top.select(F.row_number().over(Window.orderBy(*newest)).alias("rank"), *STORE_VIEW)


def recent_logs_per_app(logs: DataFrame, n: int = P.RECENT_ROWS) -> DataFrame:
    """``recent_logs`` for every app at once: per app the ``n`` newest rows."""
    w = Window.partitionBy("app_name").orderBy(F.col("ingested_at").desc(), F.col("log_id").desc())
    return (
        logs.select(*STORE_VIEW, "ingested_at")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("app_name", "rank", "log_id", "timestamp", "log_level", "component", "message")
    )


def source_inventory(logs: DataFrame) -> DataFrame:
    """Rows and first load time per (app, source), newest first."""
    inv = logs.groupBy("app_name", "source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("ingested_at").alias("ingested_at")
    )
    order = [
        F.col("ingested_at").desc_nulls_last(),
        F.col("app_name").asc_nulls_first(),
        F.col("source_file").asc_nulls_first(),
    ]
    return global_position(inv, order).select("position", "app_name", "source_file", "row_count", "ingested_at")


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Distinct (app_name, source_file) pairs named by delete requests."""
    return requests.select("app_name", "source_file").dropDuplicates()


def deletion_preview(logs: DataFrame, requests: DataFrame) -> DataFrame:
    """How many requested sources exist and how many rows a delete would remove.

    The distinct pairs are left-joined to the per-source counts (one row per
    source), so each stored row counts once however often its pair is
    requested; one global aggregate then gives the three numbers.
    """
    pairs = requested_pairs(requests)
    inv = logs.groupBy("app_name", "source_file").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.join(inv, ["app_name", "source_file"], "left").agg(
        F.count(F.lit(1)).alias("requested_pairs"),
        F.count("rows").alias("matched_sources"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("matched_rows"),
    )


def list_apps(logs: DataFrame) -> DataFrame:
    """Distinct non-null app names, numbered in code-point order."""
    apps = logs.select("app_name").filter(F.col("app_name").isNotNull()).distinct()
    return global_position(apps, [F.col("app_name").asc()]).select("position", "app_name")


def severity_by_app(logs: DataFrame) -> DataFrame:
    """Rows per app and severity grade."""
    sev, rank = X.severity("message")
    return (
        logs.select("app_name", sev.alias("severity"), rank.alias("severity_rank"))
        .groupBy("app_name", "severity", "severity_rank")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def level_counts_by_app(logs: DataFrame) -> DataFrame:
    """Rows per app and level word exactly as written."""
    return logs.groupBy("app_name", "log_level").agg(F.count(F.lit(1)).alias("row_count"))


def top_components_by_app(logs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` components with the most rows per app (ties by name)."""
    counts = (
        logs.filter(F.col("component").isNotNull())
        .groupBy("app_name", "component")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    w = Window.partitionBy("app_name").orderBy(F.col("row_count").desc(), F.col("component").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("app_name", "rank", "component", "row_count")
    )


def parse_quality_by_app(logs: DataFrame) -> DataFrame:
    """How often parsing fell back to defaults or left fields empty, per app."""
    c = F.col
    return logs.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(c("timestamp") == F.lit(P.TIMESTAMP_DEFAULT)).alias("unknown_timestamps"),
        F.count_if(c("timestamp").isNull()).alias("null_timestamps"),
        F.count_if(c("component") == c("app_name")).alias("app_as_component"),
        F.count_if(c("component").isNull()).alias("null_components"),
        F.count_if(c("message").isNull()).alias("null_messages"),
        F.count_if(c("message") == F.lit("")).alias("empty_messages"),
    )


def incident_counts(df: DataFrame, by: str) -> DataFrame:
    """Rows, exact ERROR rows and exact WARN rows per key, with the incident grade."""
    out = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("log_level") == F.lit(P.INCIDENT_ERROR_LEVEL)).alias("error_count"),
        F.count_if(F.col("log_level") == F.lit(P.INCIDENT_WARN_LEVEL)).alias("warn_count"),
    )
    return out.withColumn("grade", X.incident_grade("error_count", "warn_count"))


def incident_severity_by_app(logs: DataFrame) -> DataFrame:
    """The incident grade of each app's whole store."""
    return incident_counts(logs, "app_name").select("app_name", "row_count", "error_count", "warn_count", "grade")


def duplicate_load_report(logs: DataFrame) -> DataFrame:
    """Sources holding rows loaded more than once, with their extra copies.

    Copies are counted per distinct content first (a partial aggregation on the
    full content key spreads a hot app over many tasks), then summed per source.
    """
    content = ["app_name", "source_file", "timestamp", "log_level", "component", "message"]
    per_content = logs.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_content.groupBy("app_name", "source_file")
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_copies", F.col("row_count") - F.col("distinct_rows"))
        .filter(F.col("extra_copies") > 0)
    )


def approx_distinct_messages_by_app(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null messages per app.

    One small sketch per app and task is merged after the shuffle, so the cost
    does not depend on how many distinct messages there are.
    """
    return logs.groupBy("app_name").agg(
        F.approx_count_distinct("message", rsd=rsd).cast("double").alias("distinct_messages")
    )


def hourly_severity(logs: DataFrame, time_col: str = "ingested_at") -> DataFrame:
    """Rows per app, hour and severity grade: the severity trend of each app.

    The hour is the load time truncated to the hour (a ``timestamp_ntz``).
    """
    sev, rank = X.severity("message")
    return (
        logs.select(
            "app_name", F.date_trunc("hour", F.col(time_col)).alias("hour"), sev.alias("severity"), rank.alias("severity_rank")
        )
        .groupBy("app_name", "hour", "severity", "severity_rank")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def search_text_key(query: str = "query"):
    """A search text folded for comparison: trimmed, lower-cased, inner runs of
    white space made one space."""
    return F.trim(F.regexp_replace(F.lower(F.col(query)), "[ \\t\\n\\r\\f\\x0B]+", " "))


def repeated_searches(searches: DataFrame) -> DataFrame:
    """Searches asked more than once with the same folded text and filters.

    Empty filters count as no filter. One row per repeated group with its
    size, its first search (earliest asked, then lowest id) and its time span.
    """
    def filt(c):
        return F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c))

    keyed = searches.select(
        "query_id",
        "asked_at",
        search_text_key().alias("query_text"),
        *[filt(c).alias(c) for c in ("app_name", "log_level", "component")],
    )
    first = F.min_by(F.col("query_id"), F.struct(F.col("asked_at"), F.col("query_id")))
    return (
        keyed.groupBy("query_text", "app_name", "log_level", "component")
        .agg(
            F.count(F.lit(1)).alias("search_count"),
            first.alias("first_query_id"),
            F.min("asked_at").alias("first_asked_at"),
            F.max("asked_at").alias("last_asked_at"),
        )
        .filter(F.col("search_count") >= 2)
    )
