"""Encode texts with a word-based tokenizer file, each distinct word once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from itertools import islice

CACHED_WORDS = 400_000
_ASCII_LETTER = rb"[a-z]"
_LATIN_LETTER = rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])"  # with those from ß to ÿ
_LATIN_LETTERS = "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
# Byte-level models write bytes that are no visible Latin-1 character as characters from 256 on.
_HIDDEN = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


class WordEncoder:
    """Ids of whole texts by a lower-casing tokenizer that never joins across white space.

    Each distinct word between white space is encoded by the library once and
    remembered. When ``CACHED_WORDS`` words are held, the later half is dropped:
    words that come early in a corpus tend to be its frequent ones.
    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, tokenizer_json: str, id_bytes: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(id_bytes, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[bytes, bytes] = {}
        whole = self.tokenizer.encode(_LATIN_LETTERS, add_special_tokens=False).ids
        letter = _LATIN_LETTER if self._merged(_LATIN_LETTERS.encode()) == self._pack(whole) else _ASCII_LETTER
        self.plain = re.compile(letter + rb"+").fullmatch
        self.word_then_marks = re.compile(rb"(.*" + letter + rb")([!-&(-/:-@\[-`{-~]+)", re.DOTALL).fullmatch

    def _pack(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.packed.__getitem__, ids))

    def _merged(self, word: bytes) -> bytes:
        """Ids of a word that is one piece for the tokenizer: only its merges are left to do."""
        text = word.decode() if word.isascii() else word.decode("latin-1").translate(_HIDDEN)
        packed = self.packed
        return b"".join([packed[t.id] for t in self.model.tokenize(text)])

    def _learn(self, words: set[bytes]) -> None:
        known, later, split = self.known, [], []
        for word in words:
            if self.plain(word):
                known[word] = self._merged(word)
            elif (parts := self.word_then_marks(word)) and b"'" not in word:
                split.append((word, *parts.groups()))
            else:
                later.append(word)
        rest = {p for _, *parts in split for p in parts} - known.keys() - set(later)
        for word in [w for w in rest if self.plain(w)]:
            known[word] = self._merged(word)
            rest.discard(word)
        later += rest
        for word, found in zip(later, self.tokenizer.encode_batch_fast([w.decode() for w in later], add_special_tokens=False)):
            known[word] = self._pack(found.ids)
        for word, head, marks in split:
            known[word] = known[head] + known[marks]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        split = [t.translate(_LOWER).split() for t in texts]
        words = set().union(*split)
        if new := words - self.known.keys():
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
                new = words - self.known.keys()
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, own)) for own in split]


_ENCODERS: dict[tuple[int, int], WordEncoder] = {}


def word_encoder(tokenizer_json: str, id_bytes: int = 2) -> Callable[[], WordEncoder]:
    """For ``write_token_files``: the encoder of a worker, kept between its tasks."""

    def get() -> WordEncoder:
        key = hash(tokenizer_json), id_bytes
        if key not in _ENCODERS:
            _ENCODERS[key] = WordEncoder(tokenizer_json, id_bytes)
        return _ENCODERS[key]

    return get
