"""The log store: one table for lines of every origin, with shared ids, and deletes.

The store is a Parquet table partitioned by ``app_name`` and ``source_file``,
so deleting a source is dropping its partition folder, whatever its rows came
from, and a filter on the app prunes partitions. The last partition level is
the load that wrote the rows. ``origin``, ``origin_file`` and ``origin_pos``
tell where a row came from: an upload and its line, a shipped file and the
line's offset, or an older store and the row's id there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtrawl.functions import patterns as P
from logtrawl.operators.ledger import Ledger
from logtrawl.sources import files

STORE_COLUMNS = ("log_id", "app_name", "timestamp", "log_level", "component", "message", "source_file", "ingested_at")
ORIGIN_COLUMNS = ("origin", "origin_file", "origin_pos")
STORE_SCHEMA = (
    "log_id long, timestamp string, log_level string, component string, message string, ingested_at timestamp_ntz, "
    "origin string, origin_file string, origin_pos long, app_name string, source_file string, load string"
)
PARTITION_COLUMNS = ("app_name", "source_file")
LOAD_COLUMN = "load"
REMOVED_SCHEMA = "log_id long, app_name string, source_file string"
TASK_BITS = 33  # monotonically_increasing_id has the task number above these bits


def for_partitioned_write(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by their partition values before a partitioned write.

    Without this every task writes a file into every partition folder it
    touches (tasks x partitions small files). The ``rebalance`` hint lets AQE
    send each partition's rows to few tasks, split a hot partition (a large
    app) over several tasks and merge small ones.
    """
    return df.hint("rebalance", *cols)


def width_violations(parsed: DataFrame, keys=("file_id", "line_num"), widths=P.FIELD_WIDTHS) -> DataFrame:
    """One row per parsed line and field longer than the store allows.

    Lengths are in characters (code points). Output: keys..., field, length, width.
    """
    checks = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.char_length(F.col(name)).cast("int").alias("length"), F.lit(w).alias("width"))
            for name, w in widths
        ]
    )
    return (
        parsed.select(*keys, F.inline(F.filter(checks, lambda c: c["length"] > c["width"])))
        .select(*keys, "field", "length", "width")
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, path)


def create_store(spark: SparkSession, path: str) -> None:
    """Create an empty store at ``path`` if none is there."""
    if not path_exists(spark, path):
        spark.createDataFrame([], STORE_SCHEMA).write.partitionBy(*PARTITION_COLUMNS, LOAD_COLUMN).parquet(path)


def read_loads(spark: SparkSession, path: str, loads: list[str] | None = None) -> DataFrame:
    """Stored rows with their origin; of some loads only, if named."""
    rows = without_removed(spark.read.schema(STORE_SCHEMA).parquet(path), path)
    if loads is not None:
        rows = rows.where(F.col(LOAD_COLUMN).isin(loads))
    return rows.select(*ORIGIN_COLUMNS, *STORE_COLUMNS, LOAD_COLUMN)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store with an explicit schema (partition values stay strings)."""
    return read_loads(spark, path).select(*STORE_COLUMNS)


def remove_rows(spark: SparkSession, table_path: str, removed: DataFrame) -> DataFrame:
    """Remove single rows, given as ``log_id, app_name, source_file``, from a store or an index.

    Their ids are listed beside the table, and every reader here leaves them
    out, so nothing is written anew. Returns the rows as listed.
    """
    path = f"{table_path.rstrip('/')}/_removed/{uuid.uuid4().hex}"
    removed.select("log_id", *PARTITION_COLUMNS).write.parquet(path)
    return spark.read.schema(REMOVED_SCHEMA).parquet(path)


def without_removed(rows: DataFrame, table_path: str) -> DataFrame:
    """A table's rows without those that ``remove_rows`` has listed."""
    spark, folder = rows.sparkSession, f"{table_path.rstrip('/')}/_removed"
    if not path_exists(spark, folder):
        return rows
    return rows.join(spark.read.schema(REMOVED_SCHEMA).parquet(f"{folder}/*").select("log_id"), "log_id", "left_anti")


def _write_load(rows: DataFrame, store_path: str, load: str) -> None:
    """Write the rows of one load; a second try replaces what the first one wrote."""
    rows = for_partitioned_write(rows.withColumn(LOAD_COLUMN, F.lit(load)), *PARTITION_COLUMNS)
    rows = rows.select(*STORE_COLUMNS, *ORIGIN_COLUMNS, LOAD_COLUMN)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS, LOAD_COLUMN).parquet(store_path)


def _highest_id(spark: SparkSession, store_path: str):
    return lambda: int(read_store(spark, store_path).agg(F.max("log_id")).first()[0] or 0)


def adopt_logs(spark: SparkSession, store_path: str, logs: DataFrame, load: str = "adopted") -> None:
    """Take rows of an older store over with all their values, ids included.

    Ids given out later lie above theirs. Do this before other loads: their
    ids could meet those of the rows taken over.
    """
    ledger = Ledger(spark, store_path)
    if ledger.finished(load):
        return
    create_store(spark, store_path)
    origin = F.lit("store").alias("origin"), F.lit("").alias("origin_file"), F.col("log_id").alias("origin_pos")
    _write_load(logs.select(*STORE_COLUMNS, *origin), store_path, load)
    ledger.reserve(load, 0, _highest_id(spark, store_path))
    ledger.finish(load)


def append_logs(
    spark: SparkSession, store_path: str, parsed: DataFrame, load: str | None = None, ingested_at: Column | None = None
) -> DataFrame:
    """Append parsed rows to the store with fresh ids and one load time; returns them as stored.

    ``parsed`` has app_name, timestamp, log_level, component, message and
    source_file, and the origin columns unless the rows have no known origin.
    Nothing is deduplicated, and fields of any length are stored.

    ``load`` names the append. Appending again under a name that has finished
    does nothing, so a restarted stream repeats no batch; without a name, each
    call is a load of its own. The rows are written to a folder beside the
    store first. That fixes their order, so a load that failed half-way goes on
    with the ids it had. They are then numbered from the first id that the
    ledger reserves: each task's rows follow those of the tasks before it.
    """
    load = load or f"append-{uuid.uuid4().hex}"
    ledger = Ledger(spark, store_path)
    if not ledger.finished(load):
        create_store(spark, store_path)
        stage, own = f"{store_path.rstrip('/')}/_staged/{load}", False
        if not path_exists(spark, f"{stage}/_SUCCESS"):
            missing = {"origin": "string", "origin_file": "string", "origin_pos": "long"}
            parsed = parsed.select("*", *(F.lit(None).cast(t).alias(c) for c, t in missing.items() if c not in parsed.columns))
            load_time = ingested_at if ingested_at is not None else F.localtimestamp()
            rows = parsed.withColumn("ingested_at", load_time).withColumn("log_id", F.monotonically_increasing_id())
            rows.select(*STORE_COLUMNS, *ORIGIN_COLUMNS).write.mode("overwrite").parquet(stage)
            own = True
        staged = spark.read.parquet(stage).withColumn("task", F.shiftright("log_id", TASK_BITS))
        tasks = staged.groupBy("task").agg(F.count("*").alias("n"))  # one row for each task that wrote
        before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
        total = tasks.agg(F.sum("n")).first()[0]
        if total:
            first = ledger.reserve(load, total, _highest_id(spark, store_path))
            place = F.col("log_id").bitwiseAND(F.lit((1 << TASK_BITS) - 1))
            numbered = staged.join(F.broadcast(tasks.select("task", F.coalesce(before, F.lit(0)).alias("before"))), "task")
            _write_load(numbered.withColumn("log_id", F.lit(first) + F.col("before") + place), store_path, load)
        ledger.finish(load)
        if own:
            folder, fs = files.locate(spark, stage)
            fs.delete(folder, True)
    return read_loads(spark, store_path, [load])


def delete_sources(logs: DataFrame, requests: DataFrame) -> DataFrame:
    """Store rows whose (app_name, source_file) pair no request names exactly.

    A left anti join on the distinct pairs: the request side is deduplicated
    first, nulls never match, and AQE broadcasts the pairs when they are small.
    """
    pairs = requests.select("app_name", "source_file").dropDuplicates()
    return logs.join(pairs, ["app_name", "source_file"], "left_anti").select(*logs.columns)


def delete_partitions(spark: SparkSession, table_path: str, pairs: list[tuple[str, str]]) -> int:
    """Drop the partition folders of (app_name, source_file) pairs from a table.

    Folder names are escaped the way Spark writes them. Returns how many
    folders were removed.
    """
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    removed = 0
    for app, source in pairs:
        p, fs = files.locate(spark, f"{table_path}/app_name={escape(app)}/source_file={escape(source)}")
        if fs.exists(p) and fs.delete(p, True):
            removed += 1
    return removed
