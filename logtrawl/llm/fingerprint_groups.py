"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint has a bit for each place where most shingle hashes of the text
have one, so similar texts get fingerprints that differ in few bits. Pairs
within two bits are found by keys that tolerate errors: the fingerprint is cut
into three segments, of which two errors leave one whole, and then one of the
other two has at most one error. A key joins a whole segment with the number of
a Golay codeword near the next segment. The code's balls of radius three fill
the space, so a segment in the middle of a ball keeps its codeword under an
error; one at the rim also takes the codewords one step further out, and
segments that differ in one bit always share a number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrawl.llm.arrow_text import text_slices, word_runs
from logtrawl.llm.components import connected_components
from logtrawl.llm.storage import stored

SHINGLE_SEED = 42
DISTANCE = 2  # bits in which linked fingerprints may differ; the keys are made for this distance
GOLAY_POLYNOMIAL = 0b110001110101  # generator of the (23, 12) code
CODE_BITS, CHECK_BITS, RADIUS = 23, 11, 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
PAIRED = 16  # a key with more fingerprints than this is searched by neighbouring values


def fingerprint(text: bytes, size: int = 3) -> int:
    """The fingerprint of a text's ``size``-word shingles, repeats included.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    import xxhash

    hashed = partial(xxhash.xxh64_intdigest, seed=SHINGLE_SEED)
    ones, total, last = np.zeros(64, np.int64), 0, []

    def add(shingles) -> None:
        nonlocal ones, total
        hashes = np.fromiter(map(hashed, shingles), ">u8")
        lanes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        # Eight bits are counted in one addition; 255 rows fill a lane at most.
        ones += np.add.reduceat(lanes, np.arange(0, len(lanes), 255)).view(np.uint8).sum(0, dtype=np.int64)
        total += len(hashes)

    for words in word_runs(text.lower()):
        words = last + words
        if len(words) >= size:
            add(map(b" ".join, zip(*(words[i:] for i in range(size)))))
        last = words[max(0, len(words) - size + 1) :]
    if not total and last:
        add([b" ".join(last)])
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of every 12-bit half word, and the errors that lead to near codewords.

    For each value of the check bits, the first error has up to three bits. Where
    it has three, five errors of four bits follow; other entries are -1.
    """
    remainder, column = 1, []
    for _ in range(CODE_BITS + 1):
        column.append(remainder)
        remainder <<= 1
        if remainder >> CHECK_BITS:
            remainder ^= GOLAY_POLYNOMIAL
    checks = np.zeros((2, 1 << 12), np.int64)
    for half in (0, 1):
        for bit in range(12):
            checks[half] ^= np.where(np.arange(1 << 12) >> bit & 1, column[12 * half + bit], 0)
    errors = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(RADIUS + 2):
        for bits in combinations(range(CODE_BITS), weight):
            error = sum(1 << b for b in bits)
            errors[checks[0, error & 0xFFF] ^ checks[1, error >> 12]].append(error)
    near = np.full((len(errors), max(map(len, errors))), -1, np.int64)
    for i, found in enumerate(errors):
        near[i, : len(found)] = found
    return checks, near


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 23-bit words: row numbers, and numbers of codewords near each row's word.

    Words that differ in at most one bit share a codeword.
    """
    checks, near = _golay_tables()
    errors = near[checks[0, words & 0xFFF] ^ checks[1, words >> 12]]
    row, column = np.nonzero(errors >= 0)
    return row, (words[row] ^ errors[row, column]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys; fingerprints that differ in at most two bits share a key."""
    parts = [(fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for i, whole in enumerate(parts):
        row, codeword = near_codewords(parts[(i + 1) % len(parts)])
        rows.append(row)
        keys.append((i << CODE_BITS | whole[row]) << 12 | codeword)
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(fingerprints: DataFrame) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            row, key = fuzzy_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[row])], names=["key", "fingerprint"])

    return fingerprints.select("fingerprint").mapInArrow(keys, "key long, fingerprint long")


def similar_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within two bits of each other.

    Within a key of few fingerprints every pair is compared. Around a common
    text a key may hold very many; each of those then names itself and all 64
    values one bit away. Two fingerprints are within two bits just when they name a common
    value, so linking all that name it to the least of them loses no link, and
    the work grows with their number, not with its square.
    """
    keyed = stored(_keyed(fingerprints), "fingerprint-keys")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, "key")

    few = shared.where(F.col("n") <= PAIRED).groupBy("key").agg(F.collect_list("fingerprint").alias("others"))
    few = few.select(F.explode("others").alias("a"), "others")
    close = F.filter("others", lambda b: (b < F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= DISTANCE))
    pairs = few.select("a", F.explode(close).alias("b"))

    many = shared.where(F.col("n") > PAIRED).select("fingerprint").distinct()
    flipped = F.expr("transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i))")
    named = many.select("fingerprint", F.explode(F.array_append(flipped, F.col("fingerprint"))).alias("value"))
    around = named.groupBy("value").agg(F.collect_list("fingerprint").alias("near")).where("size(near) > 1")  # at most 65
    stars = around.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b")
    return pairs.unionByName(stars).distinct()


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by their fingerprints: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 hexadecimal digits. Documents whose fingerprints differ in at most two bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable by links.
    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Rows without a ``doc_id`` are left out; repeated rows stay.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = np.fromiter(map(fingerprint, part.texts()), np.uint64, len(part)).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.keys, pa.array(found)], names=["doc_id", "fingerprint"])

    rows = docs.where("doc_id is not null").select("doc_id", "text")
    signed = stored(rows.mapInArrow(sign, "doc_id long, fingerprint long"), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(distinct))
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return signed.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
