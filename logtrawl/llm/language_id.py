"""Language identification with a string kernel.

Two texts are as alike as the n-grams of one to three bytes that both contain
(a blended-spectrum presence kernel, cosine-normalised). A bounded labelled
sample gives the n-grams, the landmark texts of a Nystroem approximation and
one ridge regression per language; whole texts are then scored in batches by
matrix products with the landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtrawl.llm.arrow_text import ASCII_LOWER, TextSlice, text_slices

UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray  # codes of the n-grams, ascending
    landmarks: np.ndarray  # n-grams x landmarks, normalised presence
    weights: np.ndarray  # (landmarks + 1) x languages


def _gram_codes(part: TextSlice) -> tuple[np.ndarray, list[np.ndarray]]:
    """Lower-cased bytes, and the codes of the 1-, 2- and 3-grams that start at each byte."""
    text = ASCII_LOWER[part.data]
    if len(text) > 1:  # capital letters with accents: C3 80-9E to C3 A0-BE
        accented = (text[:-1] == 0xC3) & (text[1:] >= 0x80) & (text[1:] <= 0x9E) & (text[1:] != 0x97)
        text[1:][accented] += 0x20
    one = text.astype(np.int32)
    two = (one[:-1] << 8 | one[1:]) + (1 << 8)
    three = (one[:-2] << 16 | one[1:-1] << 8 | one[2:]) + (1 << 8) + (1 << 16)
    return text, [one, two, three]


_CODES = (1 << 8) + (1 << 16) + (1 << 24)


def presence(part: TextSlice, slot: np.ndarray, n_grams: int) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams each row contains (rows x n-grams, 0 or 1), and whether it has a letter.

    ``slot`` gives each code's column; column ``n_grams`` takes all others.
    """
    text, codes = _gram_codes(part)
    lengths = np.diff(part.bounds)
    row = np.repeat(np.arange(len(part), dtype=np.int64) * (n_grams + 1), lengths)
    seen = np.zeros(len(part) * (n_grams + 1), np.uint8)
    for size, found in enumerate(codes, 1):
        inside = row[: len(found)] == row[size - 1 :] if size > 1 else slice(None)
        seen[(row[: len(found)] + slot[found])[inside]] = 1
    letters = np.concatenate(([0], np.cumsum(_LETTER[text])))
    lettered = letters[part.bounds[1:]] > letters[part.bounds[:-1]]
    for i in np.flatnonzero(~lettered & (lengths > 0)):
        own = part.data[part.bounds[i] : part.bounds[i + 1]]
        lettered[i] = own.max() > 127 and any(c.isalpha() for c in own.tobytes().decode())
    return seen.reshape(len(part), n_grams + 1)[:, :n_grams], lettered


def _slots(grams: np.ndarray) -> np.ndarray:
    slot = np.full(_CODES, len(grams), np.int16)
    slot[grams] = np.arange(len(grams), dtype=np.int16)
    return slot


def _normalised(seen: np.ndarray) -> np.ndarray:
    seen = seen.astype(np.float32)
    return seen / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))


def fit_language_model(
    labelled: DataFrame, per_language: int = 400, n_grams: int = 3000, n_landmarks: int = 256, ridge: float = 0.1
) -> LanguageModel:
    """Learn from ``doc_id, text, lang`` rows with a language.

    The sample is bounded: the whole texts of ``per_language`` rows of each
    language, chosen by a hash of ``doc_id``.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("place", F.row_number().over(pick)).where(F.col("place") <= per_language)
    few = F.broadcast(chosen.select("doc_id").distinct())  # per_language ids of each language
    found = rows.join(few, "doc_id", "left_semi").select("lang", "text")
    sample = found.toArrow().to_batches()
    if not sample or not sum(b.num_rows for b in sample):
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros((1, 0), np.float32))
    batch = pa.Table.from_batches(sample).sort_by([("lang", "ascending"), ("text", "ascending")]).combine_chunks().to_batches()[0]
    counts, seen, names = np.zeros(_CODES, np.int32), [], []
    for part in text_slices([batch]):
        for a, b in zip(part.bounds[:-1], part.bounds[1:]):
            own = TextSlice(part.keys[:1], part.data[a:b], np.array([0, b - a]))
            for codes in _gram_codes(own)[1]:
                counts[np.unique(codes)] += 1
    common = np.argsort(-counts, kind="stable")[:n_grams]
    grams = np.sort(common[counts[common] > 0])
    for part in text_slices([batch], 1 << 20):
        seen.append(presence(part, _slots(grams), len(grams))[0])
        names += part.keys.to_pylist()
    x, languages = _normalised(np.concatenate(seen)), sorted(set(names))
    marks = x[np.linspace(0, len(x) - 1, min(n_landmarks, len(x))).astype(int)]
    # Ridge regression on the Nystroem features K(x, marks) K(marks, marks)^-1/2, one target (+1 or -1) per language.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6 * max(values[-1], 1e-9))) @ vectors.T
    z = np.column_stack([x @ marks.T @ root, np.ones(len(x))])
    targets = np.where(np.array(names)[:, None] == np.array(languages)[None], 1.0, -1.0)
    solved = np.linalg.solve(z.T @ z + ridge * np.diag([1.0] * (z.shape[1] - 1) + [1e-6]), z.T @ targets)
    weights = np.vstack([root @ solved[:-1], solved[-1:]])
    return LanguageModel(languages, grams, np.ascontiguousarray(marks.T), weights.astype(np.float32))


_SLOTS: dict[bytes, np.ndarray] = {}


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each whole text: ``doc_id, lang_pred, score`` (0 to 1), ``has_letter``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNKNOWN])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        key = m.grams.tobytes()
        if key not in _SLOTS:
            _SLOTS.clear()
            _SLOTS[key] = _slots(m.grams)
        for part in text_slices(batches, 1 << 21):
            best, score, letters = np.full(len(part), len(m.languages)), np.zeros(len(part)), np.zeros(len(part), bool)
            for i in range(0, len(part), 1000):
                j = min(i + 1000, len(part))
                own = TextSlice(part.keys[i:j], part.data[part.bounds[i] : part.bounds[j]], part.bounds[i : j + 1] - part.bounds[i])
                seen, lettered = presence(own, _SLOTS[key], len(m.grams))
                letters[i:j] = lettered
                if not m.languages:
                    continue
                margins = _normalised(seen) @ m.landmarks @ m.weights[:-1] + m.weights[-1]
                best[i:j] = np.where(lettered, margins.argmax(1), len(m.languages))
                score[i:j] = np.where(lettered, np.clip((margins.max(1) + 1) / 2, 0, 1), 0)
            columns = [part.keys, pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(letters)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "has_letter"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, lang_pred string, score double, has_letter boolean")
