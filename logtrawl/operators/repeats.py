"""Lines that were loaded again, as when a grown log file is uploaded anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtrawl.functions import patterns as P

SOURCE = ("app_name", "source_file")
CONTENT = ("timestamp", "log_level", "component", "message")


def repeated_rows(logs: DataFrame) -> DataFrame:
    """Rows to remove: ``log_id`` and source of those that an earlier load of the source has already.

    A load is what a source got within one second. It repeats an earlier load
    if they share a line with a time of its own; lines without one, such as
    stack frames, may be equal by chance. Of each set of equal lines, the later
    load then loses as many as the earlier one holds (the fullest one, if it repeats several),
    the last ids first. Lines repeated within one load stay.

    Lines are compared by a digest. Loads are compared through the distinct
    lists of loads that share a line: a file loaded five times gives few
    such lists, however many lines it has.
    """
    timed = F.col("timestamp").isNotNull() & (F.col("timestamp") != P.TIMESTAMP_DEFAULT)
    line = F.sha2(F.to_json(F.struct(*CONTENT)), 256).alias("line")  # leaves nulls out, so they differ from empty texts
    second = F.substring(F.col("ingested_at").cast("string"), 1, len("2026-02-01 10:30:00"))  # free of time zones
    rows = logs.select("log_id", *SOURCE, second.alias("load"), line, timed.alias("timed"))
    held = rows.groupBy(*SOURCE, "line", "load").agg(F.count("*").alias("n"), F.max("timed").alias("timed"))

    lists = held.where("timed").groupBy(*SOURCE, "line").agg(F.array_sort(F.collect_list("load")).alias("loads"))
    lists = lists.where("size(loads) > 1").select(*SOURCE, "loads").distinct()
    pairs = lists.select(*SOURCE, "loads", F.explode("loads").alias("load"))
    pairs = pairs.select(*SOURCE, "load", F.explode(F.filter("loads", lambda x: x < F.col("load"))).alias("earlier")).distinct()

    before = held.select(*SOURCE, "line", F.col("load").alias("earlier"), F.col("n").alias("n_before"))
    lost = held.join(pairs, [*SOURCE, "load"]).join(before, [*SOURCE, "line", "earlier"])
    lost = lost.groupBy(*SOURCE, "line", "load").agg(F.max("n_before").alias("lost"))
    last_first = F.row_number().over(Window.partitionBy(*SOURCE, "line", "load").orderBy(F.desc("log_id")))
    ranked = rows.join(lost, [*SOURCE, "line", "load"]).withColumn("turn", last_first)
    return ranked.where("turn <= lost").select("log_id", *SOURCE)
