import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logtrawl.operators import index as IX
from logtrawl.operators import store as ST
from logtrawl.sources.tables import read_table, table_path
from logtrawl.streaming.index_refresh import index_without_batch, read_refreshed_index, start_index_refresh


def _split(src: str, folder: str, pieces: int) -> list[str]:
    """Cut a table into ``pieces`` files, keeping its row (arrival) order."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(pieces):
        lo, hi = n * i // pieces, n * (i + 1) // pieces
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _staged(tmp, src, pieces):
    """Files of a table laid out in a staging folder, to be moved in one by one."""
    staging = os.path.join(tmp, "staging")
    os.makedirs(staging)
    return _split(src, staging, pieces)


def test_index_refresh_and_delete(spark, sf01):
    tmp = tempfile.mkdtemp(prefix="idx-")
    store = f"{tmp}/store"
    logs = read_table(spark, sf01, "parsed_logs")
    vectors = read_table(spark, sf01, "message_vectors")
    ids = [r[0] for r in logs.select("log_id").orderBy("log_id").collect()]
    cut = ids[len(ids) // 3]
    logs.filter(F.col("log_id") <= cut).select(*ST.STORE_COLUMNS).write.partitionBy(*ST.PARTITION_COLUMNS).parquet(store)
    args = (spark, store, table_path(sf01, "message_vectors"), f"{tmp}/index", f"{tmp}/ck")
    start_index_refresh(*args, trigger_every=None).awaitTermination()
    logs.filter(F.col("log_id") > cut).select(*ST.STORE_COLUMNS).write.mode("append").partitionBy(
        *ST.PARTITION_COLUMNS
    ).parquet(store)
    start_index_refresh(*args, trigger_every=None, max_files_per_trigger=3).awaitTermination()
    refreshed = index_without_batch(read_refreshed_index(spark, f"{tmp}/index"))
    IX.rebuild_index(logs, vectors, f"{tmp}/full")
    full = IX.read_index(spark, f"{tmp}/full")
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0

    requests = read_table(spark, sf01, "delete_requests")
    IX.set_refresh_marker(spark, f"{tmp}/index", True)
    with pytest.raises(RuntimeError):
        IX.delete_sources_everywhere(spark, ST.read_store(spark, store), store, f"{tmp}/index", requests)
    IX.set_refresh_marker(spark, f"{tmp}/index", False)
    report = IX.delete_sources_everywhere(spark, ST.read_store(spark, store), store, f"{tmp}/index", requests)
    assert report["sources_removed"] >= 1
    pairs = requests.select("app_name", "source_file").distinct()
    left = index_without_batch(read_refreshed_index(spark, f"{tmp}/index"))
    assert left.join(pairs, ["app_name", "source_file"]).count() == 0
    survivors = ST.read_store(spark, store)
    assert survivors.join(pairs, ["app_name", "source_file"]).count() == 0
    assert survivors.count() == ST.delete_sources(logs, requests).count()
    # A later refresh run does not bring deleted sources back.
    start_index_refresh(*args, trigger_every=None).awaitTermination()
    again = index_without_batch(read_refreshed_index(spark, f"{tmp}/index"))
    assert again.join(pairs, ["app_name", "source_file"]).count() == 0


def test_index_refresh_adds_rows_whose_vector_comes_later(spark, sf01):
    tmp = tempfile.mkdtemp(prefix="idx-late-")
    logs = read_table(spark, sf01, "parsed_logs").where("message is not null")
    vectors = read_table(spark, sf01, "message_vectors")
    late = F.col("log_id") % 3 == 0
    logs.select(*ST.STORE_COLUMNS).write.partitionBy(*ST.PARTITION_COLUMNS).parquet(f"{tmp}/store")
    vectors.where(~late).write.parquet(f"{tmp}/vectors")
    args = (spark, f"{tmp}/store", f"{tmp}/vectors", f"{tmp}/index", f"{tmp}/ck")
    start_index_refresh(*args, trigger_every=None).awaitTermination()
    assert read_refreshed_index(spark, f"{tmp}/index").where(late).isEmpty()
    # Later vectors alone, without any new row, start the next batches.
    vectors.where(late).repartition(2).write.mode("append").parquet(f"{tmp}/vectors")
    start_index_refresh(*args, trigger_every=None, max_files_per_trigger=1).awaitTermination()
    refreshed = index_without_batch(read_refreshed_index(spark, f"{tmp}/index"))
    IX.rebuild_index(logs, vectors, f"{tmp}/full")
    full = IX.read_index(spark, f"{tmp}/full")
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def _refresh_setup(spark, tmp, rows, vectors):
    logs = spark.createDataFrame([(i, "depot", "m", "depot_upload") for i in rows], "log_id long, app_name string, message string, source_file string")
    logs.write.mode("append").partitionBy("app_name", "source_file").parquet(f"{tmp}/store")
    if vectors:
        made = spark.createDataFrame([(i, [float(v)]) for i, v in vectors], "log_id long, embedding array<float>")
        made.withColumn("embedded_at", F.localtimestamp()).write.mode("append").parquet(f"{tmp}/vectors")


def test_a_retried_refresh_batch_leaves_one_row_per_id(spark):
    """A batch is tried again after a missing vector has come; the vector's own batch follows."""
    from logtrawl.operators.store import STORE_SCHEMA
    from logtrawl.streaming.index_refresh import _writer

    tmp = tempfile.mkdtemp(prefix="idx-retry-")
    _refresh_setup(spark, tmp, [1, 2], [(1, 1)])
    write = _writer(f"{tmp}/index", f"{tmp}/store", f"{tmp}/vectors", STORE_SCHEMA)
    store = ST.read_store(spark, f"{tmp}/store").withColumn("embedding", F.lit(None).cast("array<float>"))
    write(store, 0)
    assert [r.log_id for r in read_refreshed_index(spark, f"{tmp}/index").collect()] == [1]
    _refresh_setup(spark, tmp, [], [(2, 2)])
    write(store, 0)
    arrived = spark.createDataFrame([(2, [2.0])], "log_id long, embedding array<float>")
    write(store.where("false").unionByName(arrived, allowMissingColumns=True), 1)
    assert sorted(r.log_id for r in read_refreshed_index(spark, f"{tmp}/index").collect()) == [1, 2]


def test_rewritten_vectors_leave_one_row_per_id(spark):
    tmp = tempfile.mkdtemp(prefix="idx-rewrite-")
    _refresh_setup(spark, tmp, [1, 2, 3], [(1, 1), (2, 2)])
    args = (spark, f"{tmp}/store", f"{tmp}/vectors", f"{tmp}/index", f"{tmp}/ck")
    start_index_refresh(*args, trigger_every=None).awaitTermination()
    # All vectors come again in a new file, one of them changed and one for a row that waited.
    for changed, want in ((9, {1: 1, 2: 9, 3: 3}), (9, {1: 1, 2: 9, 3: 3}), (5, {1: 1, 2: 5, 3: 3})):
        _refresh_setup(spark, tmp, [], [(1, 1), (2, changed), (3, 3)])
        start_index_refresh(*args, trigger_every=None).awaitTermination()
        got = [(r.log_id, r.embedding[0]) for r in read_refreshed_index(spark, f"{tmp}/index").collect()]
        assert sorted(got) == sorted(want.items())
