"""Byte-level BPE: whole texts to token ids and back, with DuckDB queries in each task.

A task cuts its texts into pieces by the tokenizer's split pattern and looks
each distinct piece up once. New pieces go to DuckDB as rows of (piece,
position, token). A recursive query joins neighbours with the merge table and
contracts each piece's leftmost pair of minimum rank until none is left;
ordered aggregations turn the remaining tokens into id lists and, over the
vocabulary, back into bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logtrawl.llm.arrow_text import text_slices

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces that a worker remembers, and pieces in one query.
CACHED_PIECES = 700_000
QUERY_PIECES = 30_000
READ_BYTES = 1 << 20  # text encoded at once; its words are held one by one
LONG_PIECE = 64  # bytes from which a piece is cut where no token can reach across

# Each row also holds the token after its own; positions stay without gaps, so
# a pair's second token is the row at the next position.
_MERGE_SQL = """
WITH RECURSIVE state(piece, pos, token, next_token, pair, contracted) AS (
    SELECT piece, pos, token, next_token, (m.rank::BIGINT << 32) | pos, 0
    FROM (SELECT *, lead(token) OVER (PARTITION BY piece ORDER BY pos) AS next_token FROM bytes_in) b
    LEFT JOIN merges m ON m.token_a = b.token AND m.token_b = b.next_token
  UNION ALL
    SELECT s.piece, s.pos, s.token, s.next_token, (m.rank::BIGINT << 32) | s.pos, s.contracted
    FROM (
        SELECT t.piece, t.pos - (t.pos > spot)::INT AS pos, t.contracted + 1 AS contracted,
               CASE WHEN t.pos = spot THEN merged ELSE t.token END AS token,
               CASE WHEN t.pos = spot THEN after WHEN t.pos + 1 = spot THEN merged ELSE t.next_token END AS next_token
        FROM state t
        JOIN (
            SELECT best.piece, spot, merged, second.next_token AS after
            FROM (
                SELECT piece, (min(pair) & 4294967295)::INT AS spot, (min(pair) >> 32)::INT AS merged
                FROM state GROUP BY piece HAVING min(pair) IS NOT NULL
            ) best
            JOIN state second ON second.piece = best.piece AND second.pos = best.spot + 1
        ) b ON b.piece = t.piece
        WHERE t.pos <> spot + 1
    ) s
    LEFT JOIN merges m ON m.token_a = s.token AND m.token_b = s.next_token
)
SELECT piece, pos, token
FROM state JOIN (SELECT piece, max(contracted) AS contracted FROM state GROUP BY piece) USING (piece, contracted)
ORDER BY piece, pos
"""

# The same for long pieces: a round contracts the pair of minimum rank wherever
# it stands (in a row of such pairs, every other one). Where the new token could
# start a pair of lower rank, which would go first, only the leftmost is contracted.
_MERGE_LONG_SQL = """
WITH RECURSIVE state(piece, pos, token, contracted) AS (
    SELECT piece, pos, token, 0 FROM bytes_in
  UNION ALL
    SELECT piece, pos, CASE WHEN joins THEN rank ELSE token END, contracted + 1
    FROM (
        SELECT *, lag(joins, 1, false) OVER (PARTITION BY piece ORDER BY place) AS taken
        FROM (
            SELECT *, rank IS NOT DISTINCT FROM least AND CASE WHEN leftmost THEN nth = 1
                   ELSE row_number() OVER (PARTITION BY piece, rank IS NOT DISTINCT FROM least, place - nth ORDER BY place) % 2 = 1 END AS joins
            FROM (
                SELECT *, row_number() OVER (PARTITION BY piece, rank IS NOT DISTINCT FROM least ORDER BY place) AS nth
                FROM (
                    SELECT s.*, m.rank, m.leftmost, min(m.rank) OVER (PARTITION BY piece) AS least
                    FROM (
                        SELECT *, lead(token) OVER own AS next_token, row_number() OVER own AS place
                        FROM state WINDOW own AS (PARTITION BY piece ORDER BY pos)
                    ) s
                    LEFT JOIN merges m ON m.token_a = s.token AND m.token_b = s.next_token
                ) WHERE least IS NOT NULL
            )
        )
    ) WHERE NOT taken
)
SELECT piece, pos, token
FROM state JOIN (SELECT piece, max(contracted) AS contracted FROM state GROUP BY piece) USING (piece, contracted)
ORDER BY piece, pos
"""

_DECODE_SQL = """
SELECT piece, string_agg(hex, '' ORDER BY pos) AS hex
FROM tokens_in JOIN vocabulary USING (token) GROUP BY piece ORDER BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encoder and decoder over one in-process DuckDB connection."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb

        self.ranks = ranks
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        a, b, rank = (np.array(x, np.int32) for x in zip(*merges)) if merges else [np.zeros(0, np.int32)] * 3
        leftmost = np.isin(rank, np.concatenate((a[rank < a], b[rank < b])))
        self._table("merges", token_a=a, token_b=b, rank=rank, leftmost=leftmost)
        self._table("vocabulary", token=np.array(list(ranks.values()), np.int32), hex=[t.hex() for t in ranks])
        self.byte_token = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.twos = np.array([int.from_bytes(t) for t in ranks if len(t) == 2], np.int32)
        self.threes = np.array(sorted({int.from_bytes(t[i : i + 3]) for t in ranks for i in range(len(t) - 2)}), np.int32)

    def _table(self, name: str, **columns) -> None:
        self.db.register("source", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM source")
        self.db.unregister("source")

    def cut(self, piece: bytes) -> list[bytes]:
        """Parts of a piece that merge on their own: no token that occurs in it reaches from one into the next."""
        raw = np.frombuffer(piece, np.uint8).astype(np.int32)
        two = raw[:-1] << 8 | raw[1:]
        three = np.isin(two[:-1] << 8 | raw[2:], self.threes, kind="sort")
        crossed = np.isin(two, self.twos, kind="sort")
        crossed[:-1] |= three
        crossed[1:] |= three
        edges = [0, *(np.flatnonzero(~crossed) + 1).tolist(), len(piece)]
        return [piece[i:j] for i, j in zip(edges, edges[1:])]

    def encode(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece of the split pattern (none empty)."""
        if not any(len(p) >= LONG_PIECE for p in pieces):
            return self._merge(pieces, _MERGE_SQL)
        parts = [self.cut(p) if len(p) >= LONG_PIECE else [p] for p in pieces]
        distinct = set().union(*parts)
        short, long = [p for p in distinct if len(p) < LONG_PIECE], [p for p in distinct if len(p) >= LONG_PIECE]
        ids = dict(zip(short + long, self._merge(short, _MERGE_SQL) + self._merge(long, _MERGE_LONG_SQL)))
        return [np.concatenate([ids[p] for p in own]) for own in parts]

    def _merge(self, pieces: list[bytes], statement: str) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        for i in range(0, len(pieces), QUERY_PIECES):
            part = pieces[i : i + QUERY_PIECES]
            lengths = np.fromiter(map(len, part), np.int64, len(part))
            raw = np.frombuffer(b"".join(part), np.uint8)
            first = np.repeat(np.cumsum(lengths) - lengths, lengths)
            number = np.repeat(np.arange(len(part), dtype=np.int32), lengths)
            rows = {"piece": number, "pos": (np.arange(len(raw)) - first).astype(np.int32), "token": self.byte_token[raw]}
            self.db.register("bytes_in", pa.table(rows))
            found = self.db.execute(statement).fetchnumpy()
            out += np.split(found["token"], np.flatnonzero(np.diff(found["piece"])) + 1)
        return out

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each (non-empty) id list."""
        if not ids:
            return []
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        token = np.concatenate(ids)
        rows = {"piece": np.repeat(np.arange(len(ids)), lengths), "pos": np.arange(len(token)), "token": token}
        self.db.register("tokens_in", pa.table(rows))
        return [bytes.fromhex(x) for x in self.db.execute(_DECODE_SQL).fetchnumpy()["hex"]]


class TextCodec:
    """Whole texts to id lists (written as decimal numbers) and the bytes decoded from them.

    Texts are first cut at each space that a word follows; the split pattern
    always starts a piece there, so each such chunk is encoded on its own.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import regex

        self.pairs = BytePairs(ranks)
        self.pieces_of = regex.compile(pattern).findall
        self.spaces_meet = re.compile(r" \s").search
        self.cut = re.compile(r" (?=\S)").split
        self.pieces: dict[str, tuple[bytes, bytes]] = {}
        self.chunk_ids: dict[str, bytes] = {}
        self.chunk_bytes: dict[str, bytes] = {}

    def _learn_pieces(self, new: set[str]) -> None:
        if len(self.pieces) + len(new) > CACHED_PIECES:
            self.pieces.clear()
        raw = [p.encode() for p in new]
        ranks, longer = self.pairs.ranks, [p for p in raw if p not in self.pairs.ranks]
        ids = dict(zip(longer, self.pairs.encode(longer)))
        order = [ids[p] if p in ids else np.array([ranks[p]], np.int32) for p in raw]
        for piece, own, decoded in zip(new, order, self.pairs.decode(order)):
            self.pieces[piece] = (",".join(map(str, own.tolist())).encode(), decoded)

    def _learn_chunks(self, new: set[str]) -> None:
        if len(self.chunk_ids) + len(new) > CACHED_PIECES:
            self.chunk_ids.clear()
            self.chunk_bytes.clear()
        split = {chunk: self.pieces_of(chunk) for chunk in new}
        wanted = set().union(*split.values())
        if unknown := wanted - self.pieces.keys():
            self._learn_pieces(unknown if len(self.pieces) + len(unknown) <= CACHED_PIECES else wanted)
        for chunk, pieces in split.items():
            if len(pieces) == 1:
                self.chunk_ids[chunk], self.chunk_bytes[chunk] = self.pieces[pieces[0]]
            else:
                own = [self.pieces[p] for p in pieces]
                self.chunk_ids[chunk], self.chunk_bytes[chunk] = b",".join([x[0] for x in own]), b"".join([x[1] for x in own])

    def _chunks_of(self, text: str) -> list[str]:
        first, *rest = self.cut(text) if self.spaces_meet(text) else text.split(" ")
        if not rest and not first:
            return []
        return [*([first] if first else []), *[f" {x}" for x in rest]]

    def __call__(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids, comma-joined, and its decoded bytes."""
        split = [self._chunks_of(t) for t in texts]
        wanted = set().union(*split)
        if new := wanted - self.chunk_ids.keys():
            self._learn_chunks(new if len(self.chunk_ids) + len(new) <= CACHED_PIECES else wanted)
        for chunks in split:
            yield b",".join(map(self.chunk_ids.__getitem__, chunks)), b"".join(map(self.chunk_bytes.__getitem__, chunks))


def _encoded(codec: TextCodec, batches: Iterable[pa.RecordBatch], keep_ids: bool) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, READ_BYTES):
        found = list(codec([t.decode() for t in part.texts()]))
        columns = [
            part.keys,
            pa.array([ids.count(b",") + 1 if ids else 0 for ids, _ in found], pa.int64()),
            pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in found]),
            pa.array([hashlib.sha256(text).hexdigest() for _, text in found]),
        ]
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        if keep_ids:
            columns.append(pa.array([np.fromstring(ids, np.int32, sep=",") if ids else [] for ids, _ in found], pa.list_(pa.int32())))
            names.append("ids")
        yield pa.RecordBatch.from_arrays(columns, names=names)


_CODECS: dict[tuple, TextCodec] = {}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, keep_ids: bool = True) -> DataFrame:
    """Encode ``doc_id, text`` rows and decode them again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` (digests of the
    comma-joined decimal ids and of the decoded bytes) and, with ``keep_ids``,
    ``ids``. A null or empty text has no tokens. Very long words are cut where
    no token can reach across, so they cost time by their length; only long
    mixtures of two or three letters cannot be cut and take longer.
    """
    listed = [f"{base64.b64encode(token).decode()} {rank}" for token, rank in ranks.items()]
    shared = docs.sparkSession.sparkContext.broadcast("\n".join(listed))
    key = hashlib.sha256(shared.value.encode() + pattern.encode()).hexdigest()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _CODECS:
            table = {base64.b64decode(t): int(r) for t, r in map(str.split, shared.value.split("\n"))}
            _CODECS[key] = TextCodec(table, pattern)
        yield from _encoded(_CODECS[key], batches, keep_ids)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(rows, schema + ", ids array<int>" * keep_ids)
