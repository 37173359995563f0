"""Embedding texts with a table of word vectors, and fitting such a table.

A text's vector is the mean of the vectors of its words, scaled to unit length.
Words are runs of at least three letters, digits or underscores, in lower
case, and count as often as they occur. Words without a vector are passed over;
a text with no other words has no vector, so it is never taken for similar to anything.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

WORD = re.compile(r"\w{3,}")
HELD_WORDS = 200_000  # words whose sums a fitting task holds before it sends them on


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


@dataclass
class WordModel:
    """Word vectors as one matrix, small enough to be sent to every task."""

    rows: dict[str, int]
    vectors: np.ndarray

    def embed(self, text: str | None) -> np.ndarray | None:
        known = [row for row in map(self.rows.get, words_of(text)) if row is not None]
        if not known:
            return None
        total = self.vectors[known].sum(0)
        length = float(np.sqrt(total @ total))
        return (total / length).astype(np.float32) if length > 1e-9 else None


def read_word_model(vectors: DataFrame) -> WordModel:
    """Load ``word, vector`` rows; null and all-zero vectors count as missing."""
    usable = vectors.where("vector is not null and exists(vector, x -> x <> 0)").orderBy("word").select("word", "vector").toArrow()
    words = usable["word"].to_pylist()
    matrix = np.array(usable["vector"].to_pylist(), np.float64) if words else np.zeros((0, 1))
    return WordModel({w: i for i, w in enumerate(words)}, matrix)


def embed_texts(df: DataFrame, text: str, model: WordModel, out: str = "embedding") -> DataFrame:
    """Adds ``out``: the vector of each text as ``array<float>``, or null."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*df.schema.fields, StructField(out, ArrayType(FloatType()))])

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.embed(t) for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            column = pa.array(found, pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, out])

    return df.mapInArrow(embed, schema)


def _context_vector(word: str, size: int) -> np.ndarray:
    """A word's fixed random direction, the same in every task."""
    from zlib import crc32

    return np.random.default_rng(crc32(word.encode())).choice([-1.0, 1.0], size)


def fit_word_vectors(messages: DataFrame, text: str = "message", size: int = 16, window: int = 2) -> DataFrame:
    """Word vectors ``word, vector`` learned from the neighbours of every word.

    Each word has a fixed random direction. A word's vector is the sum of the
    directions of all words up to ``window`` places away, scaled to unit length,
    so words used in the same company get like vectors. Every word gets one,
    however rare; a word that only ever stands alone has its own direction.
    Tasks add up what they read, then Spark adds up the tasks.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, directions = defaultdict(lambda: np.zeros(size)), {}

        def emit() -> pa.RecordBatch:
            vectors = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
            return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), vectors], names=["word", "vector"])

        for batch in batches:
            for message in batch.column(0).to_pylist():
                words = words_of(message)
                for i, word in enumerate(words):
                    near = words[max(0, i - window) : i] + words[i + 1 : i + 1 + window]
                    for other in near:
                        if other not in directions:
                            directions[other] = _context_vector(other, size)
                        sums[word] += directions[other]
                    if not near:
                        sums[word] += _context_vector(word, size) * 1e-3
                if len(sums) + len(directions) > HELD_WORDS:
                    yield emit()
                    sums.clear()
                    directions.clear()
        if sums:
            yield emit()

    partial = messages.select(text).mapInArrow(learn, "word string, vector array<double>")
    totals = partial.groupBy("word").agg(*(F.sum(F.col("vector")[i]).alias(f"v{i}") for i in range(size)))
    length = F.sqrt(sum(F.col(f"v{i}") * F.col(f"v{i}") for i in range(size)))
    scaled = F.array(*((F.col(f"v{i}") / length).cast("float") for i in range(size)))
    return totals.select("word", F.when(length > 0, scaled).alias("vector"))
