"""Phrases whose words occur together more often than apart.

The first pass hashes every run of one to three words with prefix polynomials
and counts hashes, each with a pointer to the chunk of documents it came from.
Hashes are cut short there, so runs may collide and get too high a count, but
never too low a one. The second pass returns to the chunks that frequent hashes
point to, tells the runs apart by their words, counts them exactly and writes
out only those phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtrawl.llm.arrow_text import ASCII_LOWER, TextSlice, Words, mix, text_slices, word_hashes
from logtrawl.llm.storage import stored

CHUNK_BYTES = 8 << 20  # text of a chunk of documents, and text whose hashes share a bucket
CHUNK_BITS = 24
READ_BYTES = 2 << 20  # text that a task hashes at a time
HELD_RUNS = 1 << 21  # hashes that a task gathers before it counts and sends them
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
IN_WORD = ~BREAKS & ~np.isin(np.arange(256), list(b" \t"))
_BASE = 0xC2B2AE3D27D4EB4F


@dataclass
class Runs:
    """Runs of ``size`` words inside one piece of text: their first words and their hashes."""

    size: int
    first: np.ndarray
    hashes: np.ndarray


def word_runs_of(part: TextSlice, codes: np.ndarray, longest: int) -> tuple[Words, np.ndarray, list[Runs]]:
    """The words of a slice, the row of each, and all runs of up to ``longest`` words; ``codes`` has each row's language."""
    words = word_hashes(part, IN_WORD)
    count = len(words.hashes)
    row = np.repeat(np.arange(len(part)), np.diff(words.first))
    piece = np.cumsum(BREAKS[part.data])[words.starts]
    powers, back = (np.full(count + 1, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    powers[0] = back[0] = 1
    powers, back = np.cumprod(powers, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.hashes * powers[:count], dtype=np.uint64)))
    salt, runs = mix(codes.view(np.uint64)), []
    for size in range(1, longest + 1):
        first = np.arange(max(0, count - size + 1))
        last = first + size - 1
        first = first[(row[first] == row[last]) & (piece[first] == piece[last])]
        hashes = (sums[first + size] - sums[first]) * back[first] + salt[row[first]] + np.uint64(size)
        runs.append(Runs(size, first, mix(hashes)))
    return words, row, runs


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, equal places together, which compresses sorted numbers well."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(raw: bytes, kind) -> np.ndarray:
    n, width = int.from_bytes(raw[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(raw[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _bucket(cells: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of 40-bit cells."""
    return cells * np.uint64(buckets) >> np.uint64(40)


def _frequent_cells(rows: DataFrame, buckets: int, longest: int, least: int) -> DataFrame:
    """``chunk, bucket, cells``: for each chunk, the short hashes that occur ``least`` times in the corpus."""
    chunk_mask, most = np.uint64((1 << CHUNK_BITS) - 1), min(least, 255)

    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(held)
        keys.sort()
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        counts = np.minimum(np.diff(np.append(starts, len(keys))), most).astype(np.uint8)
        keys = keys[starts]
        cells, chunks = keys >> np.uint64(CHUNK_BITS), (keys & chunk_mask).astype(np.uint32)
        bucket, out = _bucket(cells, buckets), []
        edges = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            out.append((int(bucket[a]), _packed(cells[a:b].astype(np.uint32)), _packed(chunks[a:b]), _packed(counts[a:b])))
        columns = [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*out))]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "cells", "chunks", "counts"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for part in text_slices(batches, READ_BYTES):
            codes, chunks = (c.to_numpy() for c in part.keys.flatten())
            _, row, runs = word_runs_of(part, codes, longest)
            for run in runs:
                held.append(run.hashes & ~chunk_mask | chunks[row[run.first]].astype(np.uint64))
                total += len(run.first)
            if total >= HELD_RUNS:
                yield count(held)
                held, total = [], 0
        if total:
            yield count(held)

    def choose(table: pa.Table) -> pa.Table:
        # Cell, chunk and count of an entry fit into one number, which sorts fast.
        entries = []
        for cells, chunks, counts in zip(*(table[c].to_pylist() for c in ("cells", "chunks", "counts"))):
            entry = _unpacked(cells, np.uint32).astype(np.uint64) << np.uint64(CHUNK_BITS) | _unpacked(chunks, np.uint32)
            entries.append(entry << np.uint64(8) | _unpacked(counts, np.uint8))
        entries = np.concatenate(entries)
        entries.sort()
        cells = (entries >> np.uint64(CHUNK_BITS + 8)).astype(np.uint32)
        starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
        often = np.add.reduceat((entries & np.uint64(255)).astype(np.int64), starts) >= most
        kept = np.repeat(often, np.diff(np.append(starts, len(cells))))
        cells, chunks = cells[kept], (entries[kept] >> np.uint64(8) & chunk_mask).astype(np.int32)
        order = np.argsort(chunks, kind="stable")
        numbers, first = np.unique(chunks[order], return_index=True)
        lists = [_packed(np.unique(x)) for x in np.split(cells[order], first[1:])] if len(numbers) else []
        bucket = pa.array([table["bucket"][0].as_py()] * len(numbers), pa.int32())
        return pa.table({"chunk": pa.array(numbers, pa.int32()), "bucket": bucket, "cells": pa.array(lists, pa.binary())})

    keyed = rows.select(F.struct("key.code", "chunk").alias("key"), "text")
    sent = keyed.mapInArrow(send, "bucket int, cells binary, chunks binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(choose, "chunk int, bucket int, cells binary")


def _same_runs(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Of runs given by the numbers of their words: one run of each kind, and how many are like it."""
    key = ids[0]
    for column in ids[1:]:
        if len(key) and (int(key.max()) + 1) * (int(column.max()) + 1) >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * (int(column.max()) + 1 if len(column) else 1) + column
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return first, counts


def _exact_counts(rows: DataFrame, cells: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``lang, size, phrase, n`` of the frequent runs in each chunk; size 0 counts all words of a language."""
    names, kinds = ["lang", "size", "phrase", "n"], [pa.string(), pa.int32(), pa.string(), pa.int64()]

    def counted(langs: pa.Array, size: int, phrases: pa.Array, counts: np.ndarray) -> pa.Table:
        columns = [langs, pa.array(np.full(len(langs), size, np.int32)), phrases, pa.array(counts.astype(np.int64))]
        return pa.table([c.cast(k) for c, k in zip(columns, kinds)], names=names)

    def recount(texts: pa.Table, found: pa.Table) -> pa.Table:
        lists = zip(found["bucket"].to_pylist(), found["cells"].to_pylist())
        wanted = np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.uint64(b << 32) | _unpacked(c, np.uint32) for b, c in lists)]))
        out = [pa.schema(zip(names, kinds)).empty_table()]
        for part in text_slices(texts.select(["key", "text"]).to_batches(), READ_BYTES):
            names_of, codes = part.keys.flatten()
            words, row, runs = word_runs_of(part, codes.to_numpy(), longest)
            langs = names_of.dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.int64)[row]
            totals = np.bincount(lang, minlength=len(langs.dictionary))
            out.append(counted(langs.dictionary, 0, pa.array([""] * len(totals)), totals))
            if not len(wanted):
                continue
            # Number the words by their letters, so that runs are told apart exactly.
            letters = ASCII_LOWER[part.data[IN_WORD[part.data]]]
            ends = np.concatenate((np.zeros(1, np.int64), np.cumsum(words.ends - words.starts)))
            spelt = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
            spelt = spelt.cast(pa.large_string()).dictionary_encode()
            number = spelt.indices.to_numpy().astype(np.int64)
            for run in runs:
                cells = run.hashes >> np.uint64(CHUNK_BITS)
                cells = _bucket(cells, buckets) << np.uint64(32) | cells & np.uint64(0xFFFFFFFF)
                first = run.first[wanted[np.minimum(np.searchsorted(wanted, cells), len(wanted) - 1)] == cells]
                one, counts = _kinds_of([lang[first], *(number[first + i] for i in range(run.size))])
                first = first[one]
                parts = [spelt.dictionary.take(pa.array(number[first + i])) for i in range(run.size)]
                phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if run.size > 1 else parts[0]
                out.append(counted(langs.dictionary.take(pa.array(lang[first])), run.size, phrases, counts))
        return pa.concat_tables(out).group_by(names[:3]).aggregate([("n", "sum")]).rename_columns(names)

    pairs = rows.groupBy("chunk").cogroup(cells.groupBy("chunk"))
    return pairs.applyInArrow(recount, "lang string, size int, phrase string, n long")


def _kinds_of(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of numbers told apart: the place of one row of each kind, and how many there are of it."""
    key = columns[0]
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * width >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * width + column
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return first, counts


def frequent_runs(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang, size, phrase, n``: runs of words that occur at least ``least`` times in a language.

    Rows of size 0 have the number of all words of each language.
    """
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // CHUNK_BYTES)
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")
    lang = F.coalesce("lang", F.lit("und"))
    rows = docs.select(chunk.alias("chunk"), F.struct(lang.alias("lang"), F.xxhash64(lang).alias("code")).alias("key"), text.alias("text"))
    cells = _frequent_cells(rows, parts, longest, least)
    counted = _exact_counts(rows, cells, parts, longest).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return stored(counted.where(f"size = 0 or n >= {least}"), "frequent-runs")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50, kept: int = 2000) -> DataFrame:
    """The strongest collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts part at punctuation and line ends, then into words at spaces and tabs,
    with A-Z in lower case. A phrase of two to ``longest`` words that occurs a
    times, at least ``least``, is cut where its halves, which occur l and r
    times, explain it best: its score is the lowest floor(1000000 * a * a / (l * r))
    over all cuts, the first of equal ones. Phrases inside a longer one that has at least ``percent``
    percent of their occurrences are left out. ``n`` counts all words of the
    language. Each language gets its ``kept`` best phrases.

    Null texts count as empty, null languages as ``und``; repeated rows count
    each time.
    """
    runs = frequent_runs(docs, longest, least)
    counts = runs.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("uses"))
    phrases = runs.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    # Every shorter run inside a phrase; those that begin or end it are the halves of its cuts.
    words = phrases.withColumn("words", F.split("phrase", " "))
    spans = words.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("length"))
    spans = spans.select("*", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("length"))).alias("first"))
    inner = spans.withColumn("part", F.array_join(F.slice("words", F.col("first") + 1, F.col("length")), " ")).drop("words")
    covered = inner.where("length > 1").groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("longer"))

    halves = inner.where("first = 0 or first + length = size").join(counts, ["lang", "part"])
    cut = F.when(F.col("first") == 0, F.col("length")).otherwise(F.col("first")).alias("cut")
    left, right = (F.max(F.when(F.col("first") == 0 if head else F.col("first") > 0, F.col("uses"))) for head in (True, False))
    cuts = halves.groupBy("lang", "phrase", "a", cut).agg(left.alias("l"), right.alias("r"))
    wide = {c: F.col(c).cast("decimal(14,0)") for c in "alr"}
    cuts = cuts.select("*", *(c.alias(f"{k}_wide") for k, c in wide.items()))
    cuts = cuts.withColumn("score", F.expr("(1000000 * (a_wide * a_wide)) div (l_wide * r_wide)"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    best = best.join(covered, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {percent} * a")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    best = best.withColumn("rank", place).where(F.col("rank") <= kept)
    totals = runs.where("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
