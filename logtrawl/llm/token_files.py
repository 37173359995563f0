"""Token-id files: one array of ids for many documents, with a compact index.

Layout of a file (little-endian): a JSON header with its length in the first
four bytes, then two Elias-Fano sequences (document keys; end offsets of the
documents in the id array) and the ids themselves, two bytes each where the
vocabulary allows it and four otherwise.

An Elias-Fano sequence stores n ascending numbers below u in about
n * (2 + log2(u / n)) bits: the low bits packed side by side, the high bits as
gaps in a bit string. The positions of every 256th set bit are kept as well,
so one entry is found by reading a few bytes of the bit string.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtrawl.llm.arrow_text import text_slices
from logtrawl.llm.storage import stored
from logtrawl.sources.tables import run_dir

SELECT_EVERY = 256


@dataclass
class EliasFano:
    """Ascending non-negative integers in near-minimal space, with random access."""

    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    marks: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, np.uint32))
        width = max(0, (int(values[-1]) // n).bit_length() - 1)
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1, np.uint8)
        bits[ones] = 1
        return cls(n, width, low, np.packbits(bits, bitorder="little"), ones[::SELECT_EVERY].astype(np.uint32))

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[a // 8 : (b + 7) // 8], bitorder="little")[a % 8 : a % 8 + b - a]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def decode(self) -> np.ndarray:
        """All entries."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        return ((ones - np.arange(self.n)) << self.low_bits) | self._low(0, self.n)

    def select(self, i: int) -> int:
        """Entry ``i``, found from the nearest mark."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.marks[i // SELECT_EVERY]), i % SELECT_EVERY
        byte, skip, size = at // 8, at % 8, 64
        while True:
            bits = np.unpackbits(self.high[byte : byte + size], bitorder="little")
            ones = np.flatnonzero(bits[skip:])
            if len(ones) > left:
                break
            size *= 4
        return int(((at + ones[left] - i) << self.low_bits) | self._low(i, i + 1)[0])

    def parts(self) -> list[np.ndarray]:
        return [self.low, self.high, self.marks]


class TokenFile:
    """A token-id file held as bytes: ids of one document, or of all."""

    def __init__(self, raw: bytes):
        size = int.from_bytes(raw[:4], "little")
        self.header = json.loads(raw[4 : 4 + size])
        at, found = 4 + size, []
        for kind, length in self.header["arrays"]:
            found.append(np.frombuffer(raw, kind, length, at))
            at += found[-1].nbytes
        n, (key_bits, end_bits) = self.header["documents"], self.header["low_bits"]
        self._keys = EliasFano(n, key_bits, *found[:3])
        self.ends = EliasFano(n, end_bits, *found[3:6])
        self.ids = found[6]

    @staticmethod
    def pack(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
        """``keys`` ascend; document ``i`` owns the next ``lengths[i]`` ids."""
        least = int(keys[0]) if len(keys) else 0
        # Differences are taken modulo 2**64, which holds any spread of 64-bit keys.
        index = EliasFano.encode(keys.astype(np.int64).view(np.uint64) - np.uint64(least & (1 << 64) - 1))
        ends = EliasFano.encode(np.cumsum(lengths))
        arrays = [*index.parts(), *ends.parts(), ids]
        header = {
            "documents": len(keys), "first_key": least, "low_bits": [index.low_bits, ends.low_bits],
            "arrays": [[a.dtype.str, len(a)] for a in arrays],
        }
        head = json.dumps(header).encode()
        return b"".join([len(head).to_bytes(4, "little"), head, *(a.tobytes() for a in arrays)])

    def __len__(self) -> int:
        return self.header["documents"]

    def keys(self) -> np.ndarray:
        return self._keys.decode() + self.header["first_key"]

    def document(self, i: int) -> np.ndarray:
        """The ids of document ``i`` of the file."""
        return self.ids[self.ends.select(i - 1) if i else 0 : self.ends.select(i)]


def _open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri)


def write_token_files(
    docs: DataFrame, encoder: Callable[[], Callable], end_id: int, folder: str, id_bytes: int = 2, file_ids: int = 16 << 20
) -> DataFrame:
    """Encode ``doc_id, text`` rows and write them in ascending ``doc_id`` order.

    ``encoder()`` is called once in each task and returns a function from a
    list of texts (bytes) to a list of little-endian id strings of ``id_bytes``
    an id. ``end_id`` follows each document. A file ends after ``file_ids`` ids.
    Returns one row per file: ``part, file, path, documents, ids, start`` where
    ``start`` is the number of ids in all files before it. Files of attempts
    that failed are not listed. Rows without a ``doc_id`` are left out.
    """
    kind, end = f"<u{id_bytes}", end_id.to_bytes(id_bytes, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(), TaskContext.get()
        store, root = _open_folder(folder)
        store.create_dir(root, recursive=True)
        keys, lengths, texts, held, number = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"part-{task.partitionId():06d}-{number:04d}-{task.taskAttemptId()}.ids"
            ids = np.frombuffer(b"".join(texts), kind)
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(TokenFile.pack(np.array(keys, np.int64), np.array(lengths, np.int64), ids))
            row = [task.partitionId(), number, f"{folder}/{name}", len(keys), len(ids)]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["part", "file", "path", "documents", "ids"])

        for part in text_slices(batches):
            for key, ids in zip(part.keys.to_pylist(), encode(list(part.texts()))):
                keys.append(key)
                texts += (ids, end)
                lengths.append(len(ids) // id_bytes + 1)
                held += lengths[-1]
                if held >= file_ids:
                    yield close()
                    keys, lengths, texts, held, number = [], [], [], 0, number + 1
        if keys:
            yield close()

    ordered = docs.select("doc_id", "text").where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "part long, file long, path string, documents long, ids long"), "token-file-list")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document of the listed files: ``doc_id, start, n_tokens, ids_crc32``.

    ``ids_crc32`` is taken over the ids as four-byte little-endian integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                folder, _, name = path.rpartition("/")
                store, root = _open_folder(folder)
                with store.open_input_stream(f"{root}/{name}") as source:
                    found = TokenFile(source.read())
                ends = found.ends.decode()
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(found.ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys()), pa.array(starts + start), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    listed = files.select("path", "start")
    return listed.repartition(F.col("path")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files below the shared folder, as a URI that Arrow opens."""
    path = run_dir(docs.sparkSession, "token-files")
    return path if "://" in path or not path.startswith("file:") else "file://" + path.removeprefix("file:")
