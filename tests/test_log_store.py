"""One log store and one index for uploads, shipped lines and older rows."""

import tempfile

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from logtrawl.operators import index as IX
from logtrawl.operators import store as ST
from logtrawl.operators.word_model import embed_texts, fit_word_vectors, read_word_model
from logtrawl.sources.tables import read_table

PARSED = "app_name string, timestamp string, log_level string, component string, message string, source_file string"


class TaskModel:
    """Embeds every text as the number of the task that reads it."""

    def embed(self, text):
        return np.array([TaskContext.get().partitionId()], np.float32)


def _line(message, app="depot"):
    return (app, "unknown", "INFO", app, message, f"{app}_upload")


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_one_large_file_is_embedded_in_several_tasks(spark):
    base = tempfile.mkdtemp(prefix="embed-")
    text = F.concat(*(F.sha2(F.concat(F.lit(str(i)), F.col("id").cast("string")), 512) for i in range(3)))
    values = {"log_id": F.col("id"), "message": text, "ingested_at": F.lit("2026-01-01").cast("timestamp_ntz")}
    logs = spark.range(0, 30_000, 1, 1).select(*(values.get(c, F.lit("x")).alias(c) for c in ST.STORE_COLUMNS))
    ST.adopt_logs(spark, f"{base}/store", logs)
    assert IX.index_new_loads(spark, f"{base}/store", f"{base}/index", TaskModel())["rows"] == 30_000
    tasks = IX.read_store_index(spark, f"{base}/index").groupBy("embedding").count().collect()
    assert len(tasks) > 1 and max(t["count"] for t in tasks) < 20_000


def test_texts_are_embedded_by_their_words(spark):
    vectors = [("disk", [1.0, 0.0]), ("full", [0.0, 1.0]), ("none", None), ("zero", [0.0, 0.0]), ("anti", [-1.0, 0.0])]
    model = read_word_model(spark.createDataFrame(vectors, "word string, vector array<float>"))
    texts = ["Disk disk FULL", "disk none zero 99", "none zero", "", None, "disk anti", "di sk"]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id int, text string, rows string")
    got = {r.id: r.embedding for r in embed_texts(rows, "text", model).collect()}
    assert got[0] == pytest.approx([2 / 5**0.5, 1 / 5**0.5]) and got[1] == [1, 0]
    assert [got[i] for i in range(2, 7)] == [None] * 5


def test_fitted_words_in_like_company_are_alike(spark):
    rows = [(f"broker {w} connection refused",) for w in ("alpha", "beta")] * 8 + [("disk gamma write failed",)] * 8 + [("lonely",), (None,)]
    model = read_word_model(fit_word_vectors(spark.createDataFrame(rows, "message string").repartition(3)))
    assert set(model.rows) == {"broker", "alpha", "beta", "gamma", "connection", "refused", "disk", "write", "failed", "lonely"}
    alpha, beta, gamma = (model.vectors[model.rows[w]] for w in ("alpha", "beta", "gamma"))
    assert alpha @ beta == pytest.approx(1, abs=1e-5) and alpha @ gamma < 0.9
