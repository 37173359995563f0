"""Keeping the search index in step with the store by a stream.

The stream watches the files of the store and of the message vectors, so either
one starts a micro-batch. New store rows look for their vectors, and new
vectors for their store rows, so a row is indexed by whichever comes last,
however late. Both tables are read only in the range of ids that the batch covers.

The index has one row per ``log_id``. What earlier batches have indexed is left
out, unless its vector has changed: then the new row is written and the old one
is listed as replaced, which hides it. Every batch is written under its batch id
(dynamic partition overwrite), so a retried batch replaces its own rows, and the
checkpoint remembers which files were consumed. A vector file that is written
anew, as when small files are merged, therefore changes nothing.

While a batch writes, a marker file in the index folder makes source deletes
wait. Deletes are mirrored by dropping the same partition folders from the
index (see ``operators.index``); a vector that comes later finds no row in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtrawl.operators.index import set_refresh_marker
from logtrawl.operators.search import INDEX_COLUMNS, search_corpus
from logtrawl.operators.store import STORE_SCHEMA, path_exists
from logtrawl.sources import files
from logtrawl.sources.tables import SCHEMAS
from logtrawl.streaming.common import BATCH_COLUMN, read_stream, write_batch

REFRESH_INDEX_SCHEMA = (
    "log_id long, message string, log_level string, component string, embedding array<float>, "
    "app_name string, source_file string, load_batch long"
)
REPLACED_SCHEMA = f"log_id long, old_batch long, {BATCH_COLUMN} long"
VECTOR_SCHEMA = SCHEMAS["message_vectors"]
PARTITIONS = ("app_name", "source_file")


def replaced_path(index_path: str) -> str:
    """Where the refresh lists index rows that newer ones replace."""
    return f"{index_path.rstrip('/')}-replaced"


def _writer(index_path: str, store_source: str, vectors_source: str, store_schema: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        set_refresh_marker(spark, index_path, True)
        try:
            lo, hi = batch.agg(F.min("log_id"), F.max("log_id")).first()
            # Ids rise with load order, so Parquet statistics skip most of both tables.
            in_range = F.col("log_id").between(F.lit(lo), F.lit(hi))
            new_rows, arrived = search_corpus(batch.where("embedding is null")), batch.where("embedding is not null").select("log_id")
            if not arrived.isEmpty():
                stored = search_corpus(spark.read.schema(store_schema).parquet(store_source).where(in_range))
                new_rows = new_rows.unionByName(stored.join(arrived, "log_id", "left_semi")).dropDuplicates(["log_id"])
            vectors = spark.read.schema(VECTOR_SCHEMA).parquet(vectors_source).where("embedding is not null").where(in_range)
            vectors = vectors.groupBy("log_id").agg(F.max_by("embedding", "embedded_at").alias("embedding"))
            found = new_rows.join(vectors, "log_id").select(*INDEX_COLUMNS)

            indexed = read_refreshed_index(spark, index_path).where(in_range).where(F.col(BATCH_COLUMN) != batch_id)
            indexed = indexed.select("log_id", F.col("embedding").alias("old_embedding"), F.col(BATCH_COLUMN).alias("old_batch"))
            changed = found.join(indexed, "log_id", "left").where("old_batch is null or old_embedding <> embedding").persist()
            replaced = changed.where("old_batch is not null").select("log_id", "old_batch")
            if not replaced.isEmpty():
                write_batch(replaced, replaced_path(index_path), batch_id)
            # Last, since writing to the index drops what was cached from reading it.
            write_batch(changed.select(*INDEX_COLUMNS), index_path, batch_id, partition_by=PARTITIONS)
            changed.unpersist()
        finally:
            set_refresh_marker(spark, index_path, False)
            batch.unpersist()

    return write


def start_index_refresh(
    spark: SparkSession,
    store_source: str,
    vectors_source: str,
    index_path: str,
    checkpoint: str,
    trigger_every: str | None = "1 minute",
    max_files_per_trigger: int | None = None,
    store_schema: str = STORE_SCHEMA,
) -> StreamingQuery:
    """Start the refresh; ``trigger_every=None`` catches up once and stops.

    ``store_source`` and ``vectors_source`` are the paths of the log store and of
    the vectors (``log_id, embedding``), each a Parquet folder or file.
    """
    store = read_stream(spark, store_source, store_schema, max_files_per_trigger)
    store = store.select(*[c for c in INDEX_COLUMNS if c != "embedding"])
    vectors = read_stream(spark, vectors_source, VECTOR_SCHEMA, max_files_per_trigger).where("embedding is not null")
    changes = store.unionByName(vectors.select("log_id", "embedding"), allowMissingColumns=True)
    writer = changes.writeStream.foreachBatch(_writer(index_path, store_source, vectors_source, store_schema))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger_every) if trigger_every else writer.trigger(availableNow=True)
    return writer.start()


def read_refreshed_index(spark: SparkSession, index_path: str) -> DataFrame:
    """The index the stream wrote (empty when it has written nothing yet)."""
    if not any(name.startswith("app_name=") for name in files.names(spark, index_path)):
        return spark.createDataFrame([], REFRESH_INDEX_SCHEMA)
    rows = spark.read.schema(REFRESH_INDEX_SCHEMA).parquet(index_path)
    if not path_exists(spark, replaced_path(index_path)):
        return rows
    replaced = spark.read.schema(REPLACED_SCHEMA).parquet(replaced_path(index_path))
    return rows.join(replaced.select("log_id", F.col("old_batch").alias(BATCH_COLUMN)), ["log_id", BATCH_COLUMN], "left_anti").select(rows.columns)


def index_without_batch(df: DataFrame) -> DataFrame:
    """The index columns of a refreshed index, without the batch that wrote them."""
    return df.select(*INDEX_COLUMNS) if BATCH_COLUMN in df.columns else df
