"""Remove text that an earlier document has already, by suffix order.

Every string of ``length`` bytes that also starts in a document with a smaller
id is removed. Strings meet in the same task by an anchor: the gram with the
least hash among those inside the string, which depends on nothing outside it.
Anchors are first compared across documents by hash alone. Only around anchors
that different texts share is text sent on. There a suffix array, cut off at
``length`` bytes and with ties in document order, gives each position's
longest previous factor: the earlier match, if any, stands next to it or next
to its equals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrawl.llm.arrow_text import TextSlice, gram_hashes, mix, text_slices
from logtrawl.llm.storage import filter_bit, filter_bits, has_bit, stored

GRAM = 24
ANCHOR_BYTES = 5  # kept of an anchor's hash where anchors are only compared, beside its bucket
CHUNK_BYTES = 32 << 20
READ_BYTES = 1 << 20  # text whose anchors are found at a time; they take about 75 times as much memory
PASSAGE_PARTS = 4  # groups of passages in each bucket, which bound the memory of a suffix array


def anchors(part: TextSlice, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all ``length``-byte strings inside a row: hash, first string, end of the last string, row.

    Strings that follow each other often have the same anchor; they make one entry.
    """
    grams = gram_hashes(part, GRAM)
    window = length - GRAM + 1
    n = len(part.data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size * 2 <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if window > size:
        least = np.minimum(least[: n], least[window - size : window - size + n])
    at = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.diff(part.bounds)
    row = np.repeat(np.arange(len(part)), lengths)
    inside = np.flatnonzero(row[:n] == row[length - 1 :])
    if not len(inside):
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    new = np.concatenate(([True], (at[inside[1:]] != at[inside[:-1]]) | (row[inside[1:]] != row[inside[:-1]])))
    starts = np.flatnonzero(new)
    first, last = inside[starts], inside[np.append(starts[1:], len(inside)) - 1]
    return grams[at[first]], first, last + length, row[first]


def _short(hashes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :ANCHOR_BYTES])


def _long(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // ANCHOR_BYTES, 8), np.uint8)
    out[:, :ANCHOR_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, ANCHOR_BYTES)
    return out.view(np.uint64).ravel()


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((mix(hashes) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _dealt(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)):
        yield int(b), order[edges[b] : edges[b + 1]]


def _shared_anchors(rows: DataFrame, buckets: int, length: int) -> DataFrame:
    """``chunk, anchors``: the anchors in each chunk of documents that different texts have."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, chunks, done = batch.column(2).to_numpy(), batch.column(3).to_numpy(), 0
            for part in text_slices([batch.select([0, 1])], READ_BYTES):
                hashes, _, _, row = anchors(part, length)
                out = []
                for bucket, own in _dealt(_bucket(hashes, buckets), buckets):
                    number, counts = np.unique(row[own], return_counts=True)
                    texts = np.column_stack([digests[done + number], chunks[done + number], counts])
                    out.append((bucket, _short(hashes[own]).tobytes(), texts.astype(np.int64).tobytes()))
                done += len(part)
                if out:
                    columns = [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*out))]
                    yield pa.RecordBatch.from_arrays(columns, names=["bucket", "anchors", "texts"])

    def compare(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([_long(x) for x in table["anchors"].to_pylist()])
        texts = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, 3) for x in table["texts"].to_pylist()])
        digest, chunk = np.repeat(texts[:, 0], texts[:, 2]), np.repeat(texts[:, 1], texts[:, 2])
        order = np.argsort(hashes)
        hashes, digest, chunk = hashes[order], digest[order], chunk[order]
        starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        several = np.minimum.reduceat(digest, starts) != np.maximum.reduceat(digest, starts)
        kept = np.repeat(several, np.diff(np.append(starts, len(hashes))))
        hashes, chunk = hashes[kept], chunk[kept]
        order = np.argsort(chunk, kind="stable")
        hashes, chunk = hashes[order], chunk[order]
        numbers, first = np.unique(chunk, return_index=True)
        lists = [_short(np.unique(x)).tobytes() for x in np.split(hashes, first[1:])] if len(numbers) else []
        return pa.table({"chunk": pa.array(numbers, pa.int32()), "anchors": pa.array(lists, pa.binary())})

    sent = rows.select("doc_id", "text", "digest", "chunk").mapInArrow(send, "bucket int, anchors binary, texts binary")
    return sent.groupBy("bucket").applyInArrow(compare, "chunk int, anchors binary")


def _passages(rows: DataFrame, shared: DataFrame, buckets: int, length: int) -> DataFrame:
    """The text around each shared anchor: ``bucket``, and columns of bytes for many passages.

    ``shared`` also names whole copies of earlier texts, which need no match.
    """

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        if found.num_rows - found["anchors"].null_count and texts.num_rows:
            wanted = np.unique(np.concatenate([_long(x or b"") for x in found["anchors"].to_pylist()]))
            copies = set(zip(found["doc_id"].to_pylist(), found["digest"].to_pylist()))
            texts = texts.filter(pa.array([k not in copies for k in zip(texts["doc_id"].to_pylist(), texts["digest"].to_pylist())], pa.bool_()))
            keys = np.column_stack([texts["doc_id"].to_numpy(), texts["digest"].to_numpy()])
            done = 0
            for part in text_slices(texts.select(["doc_id", "text"]).to_batches(), READ_BYTES):
                hashes, first, end, row = anchors(part, length)
                short = hashes & np.uint64((1 << 8 * ANCHOR_BYTES) - 1)
                at = np.minimum(np.searchsorted(wanted, short), len(wanted) - 1)
                kept = wanted[at] == short
                hashes, first, end, row = hashes[kept], first[kept], end[kept], row[kept]
                for bucket, own in _dealt(_bucket(hashes, buckets), buckets):
                    sizes = end[own] - first[own]
                    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    places = np.column_stack([keys[done + row[own]], first[own] - part.bounds[row[own]], sizes])
                    data = part.data[np.repeat(first[own], sizes) + inner].tobytes()
                    out.append((bucket, pa.compress(data, "zstd", asbytes=True), places.tobytes()))
                done += len(part)
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(columns)], names=["bucket", "data", "places"])

    return rows.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(cut, "bucket int, data binary, places binary")


def earlier_matches(data: np.ndarray, sizes: np.ndarray, documents: np.ndarray, length: int) -> np.ndarray:
    """Which positions of these passages repeat ``length`` bytes of a passage of a smaller document.

    Passages follow each other in ``data``. The suffix array covers the
    positions with ``length`` bytes left in their passage.
    """
    counts = sizes - length + 1
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    position = np.repeat(np.cumsum(sizes) - sizes, counts) + inner
    owner = np.repeat(documents, counts)
    by_document = np.argsort(owner, kind="stable")
    windows = np.lib.stride_tricks.sliding_window_view(data, length)[position[by_document]]
    keys = np.ascontiguousarray(windows).view(f"S{length}").ravel()
    suffixes = np.argsort(keys, kind="stable")
    ordered, owners = keys[suffixes], owner[by_document][suffixes]
    # Equal neighbours in suffix order have a common factor of `length`; the first of them is the earliest document.
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    earliest = owners[np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.zeros(len(position), bool)
    out[by_document[suffixes]] = owners > earliest
    return out


def _repeats(passages: DataFrame, length: int) -> DataFrame:
    """``doc_id, digest, first, last``: runs of bytes to remove (they may overlap)."""

    def match(table: pa.Table) -> pa.Table:
        listed = [np.frombuffer(x, np.int64).reshape(-1, 4) for x in table["places"].to_pylist()]
        packed = zip(table["data"].to_pylist(), listed)
        raw = b"".join([pa.decompress(x, int(p[:, 3].sum()), "zstd", asbytes=True) for x, p in packed])
        places = np.concatenate(listed)
        sizes = places[:, 3]
        # Passages that are equal (copies share most of theirs) are matched once, for their earliest document.
        starts = np.cumsum(sizes) - sizes
        names = [raw[a : a + n] for a, n in zip(starts.tolist(), sizes.tolist())]
        order = np.argsort(places[:, 0], kind="stable")
        first_of: dict[bytes, int] = {}
        leader = np.zeros(len(names), np.int64)
        for i in order.tolist():
            leader[i] = first_of.setdefault(names[i], i)
        kept = np.unique(leader)
        own = np.frombuffer(b"".join(names[i] for i in kept.tolist()), np.uint8)
        flags = earlier_matches(own, sizes[kept], places[kept, 0], length)
        counts = sizes[kept] - length + 1
        edges = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
        owner, inner = np.repeat(np.arange(len(kept)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        change = np.concatenate(([True], owner[1:] != owner[:-1]))
        begin = np.flatnonzero(flags & ((edges[:-1] == 1) | change))
        finish = np.flatnonzero(flags & ((edges[1:] == -1) | np.append(change[1:], True)))
        found = [(kept[owner[begin]], inner[begin], inner[finish] + length)]
        # A later equal passage repeats the earliest one as a whole.
        later = np.flatnonzero(places[:, 0] > places[leader, 0])
        found.append((later, np.zeros(len(later), np.int64), sizes[later]))
        # One with the same document id as its leader has the leader's matches.
        same = np.flatnonzero((places[:, 0] == places[leader, 0]) & (leader != np.arange(len(leader))))
        if len(same):
            by = np.searchsorted(found[0][0], leader[same], "left"), np.searchsorted(found[0][0], leader[same], "right")
            for i, a, b in zip(same.tolist(), *by):
                found.append((np.full(b - a, i), found[0][1][a:b], found[0][2][a:b]))
        which, first, last = (np.concatenate(x) for x in zip(*found))
        at = places[which, 2]
        return pa.table({"doc_id": places[which, 0], "digest": places[which, 1], "first": at + first, "last": at + last})

    return passages.groupBy("bucket").applyInArrow(match, "doc_id long, digest long, first long, last long")


def remove_repeats(docs: DataFrame, length: int = 50, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut repeated text: ``doc_id, kept, n_bytes, n_removed, n_spans, carried``.

    Each byte covered by a string of ``length`` bytes that also starts in a
    document with a smaller ``doc_id`` is removed; all strings are judged on
    the input. ``kept`` holds the remaining bytes (a cut may fall inside a
    character), ``n_spans`` counts the separate cuts, and ``carried`` is a
    structure of the columns named in ``carry`` (null without any). A null text counts as an
    empty one. Rows without a ``doc_id`` are left out; rows that share one do
    not remove each other's text.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    carried = (F.struct(*carry) if carry else F.lit(None).cast("boolean")).alias("carried")
    keyed = docs.where("doc_id is not null").select("doc_id", text.alias("text"), F.xxhash64(text).alias("digest"), carried)
    signed = keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"), F.crc32(F.col("text").cast("binary")).alias("crc"))
    signed = stored(signed, "text-digests")
    total = signed.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // CHUNK_BYTES)
    chunk = F.pmod(F.hash("doc_id"), F.lit(buckets)).alias("chunk")
    # Whole copies: every string of a later one starts in the first.
    firsts = signed.groupBy("digest", "n_bytes", "crc").agg(F.min("doc_id").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    copies = signed.join(firsts, ["digest", "n_bytes", "crc"]).where(f"doc_id > earliest and n_bytes >= {length}")
    copies = stored(copies.select("doc_id", "digest", F.lit(0).cast("long").alias("first"), F.col("n_bytes").alias("last")), "text-copies")
    rows = keyed.select("doc_id", "text", "digest", chunk)
    shared = _shared_anchors(rows, buckets, length)
    known = shared.unionByName(copies.select("doc_id", "digest", chunk), allowMissingColumns=True)
    repeats = _repeats(_passages(rows, known, PASSAGE_PARTS * buckets, length), length)
    cuts = stored(repeats.unionByName(copies), "repeated-text")
    bits = spark.sparkContext.broadcast(filter_bits(cuts, "doc_id"))

    kind = keyed.schema["carried"].dataType.simpleString()

    def chosen(with_cuts: bool):
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(has_bit(bits.value, batch.column(4).to_numpy()) == with_cuts))

        marked = keyed.withColumn("bit", filter_bit("doc_id"))
        return marked.mapInArrow(pick, f"doc_id long, text string, digest long, carried {kind}, bit long")

    whole = chosen(False).select(
        "doc_id", F.col("text").cast("binary").alias("kept"), F.octet_length("text").cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), "carried",
    )
    touched = chosen(True).select("doc_id", "text", "digest", "carried", chunk)
    pairs = touched.groupBy("chunk").cogroup(cuts.withColumn("chunk", chunk).groupBy("chunk"))
    return whole.unionByName(pairs.applyInArrow(_cut_texts, f"{_KEPT}, carried {kind}"))


_KEPT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def _cut_texts(texts: pa.Table, cuts: pa.Table) -> pa.Table:
    cuts = cuts.sort_by([("doc_id", "ascending"), ("digest", "ascending"), ("first", "ascending")])
    spans: dict[tuple[int, int], list[list[int]]] = {}
    for doc_id, digest, first, last in zip(*(cuts[c].to_pylist() for c in ("doc_id", "digest", "first", "last"))):
        own = spans.setdefault((doc_id, digest), [])
        if own and first <= own[-1][1]:
            own[-1][1] = max(own[-1][1], last)
        else:
            own.append([first, last])
    out = []
    for doc_id, text, digest in zip(texts["doc_id"].to_pylist(), texts["text"].cast(pa.large_string()).cast(pa.large_binary()).to_pylist(), texts["digest"].to_pylist()):
        own, at, kept = spans.get((doc_id, digest), []), 0, []
        for first, last in own:
            kept.append(text[at:first])
            at = last
        kept = b"".join([*kept, text[at:]])
        out.append((doc_id, kept, len(text), len(text) - len(kept), len(own)))
    columns = zip(*out) if out else [[]] * 5
    kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 3]
    found = [pa.array(c, k) for c, k in zip(columns, kinds)]
    return pa.table([*found, texts["carried"]], names=[*(c.split()[0] for c in _KEPT.split(", ")), "carried"])
