"""Toxicity scores from a weighted lexicon.

Texts are folded first (lower case, look-alike letters and digits written for
letters), then an Aho-Corasick automaton finds all lexicon entries in one
pass. An entry counts where a word begins with it, unless an exception phrase
covers it. The weights found are summed and set against the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrawl.llm.arrow_text import text_slices

# Cyrillic and Greek letters that look like Latin ones, then digits and signs written for letters.
LOOK_ALIKES = str.maketrans("аеорсухіјѕԁαορντικ" + "0134578@$", "aeopcyxijsdaopvtik" + "oieastbas")
_WORD = re.compile(r"\w+")
WHOLE = "."  # ends an entry that only matches as a whole word
CUT = 0.3  # scores from here on mean toxic


def fold(text: str) -> str:
    """Lower case, look-alikes as the Latin letter they stand for."""
    return text.lower().translate(LOOK_ALIKES)


@dataclass
class ToxicLexicon:
    """Word beginnings and short whole words with weights, phrases that excuse them, and the mean weight that scores ``CUT``."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    cut_weight: float = 1.0


class Scorer:
    def __init__(self, lexicon: ToxicLexicon):
        import ahocorasick

        self.lexicon = lexicon
        self.machine = ahocorasick.Automaton()
        for phrase in lexicon.exceptions:
            self.machine.add_word(phrase, (len(phrase), None, False))
        for entry, weight in lexicon.weights.items():
            if entry not in lexicon.exceptions:
                text = entry.removesuffix(WHOLE)
                self.machine.add_word(text, (len(text), weight, text != entry))
        if len(self.machine):
            self.machine.make_automaton()

    def weight(self, text: str) -> float:
        """Summed weights of the entries, over the logarithm of the text's length."""
        if not len(self.machine):
            return 0.0
        folded, found, excused = fold(text), [], []
        for last, (size, weight, whole) in self.machine.iter(folded):
            first = last + 1 - size
            if first and folded[first - 1].isalnum() or whole and folded[last + 1 : last + 2].isalnum():
                continue
            (excused if weight is None else found).append((first, last + 1, weight))
        kept = [w for a, b, w in found if not any(x <= a and b <= y for x, y, _ in excused)] if excused else [w for _, _, w in found]
        return sum(kept) / math.log10(10 + len(text)) if kept else 0.0

    def score(self, text: str) -> float:
        weight = self.weight(text)
        return weight / (weight + self.lexicon.cut_weight * (1 - CUT) / CUT)


def _beginnings(text: str, least: int, most: int) -> set[str]:
    """Word beginnings of ``least`` to ``most`` letters, and shorter words as a whole."""
    words = set(_WORD.findall(fold(text)))
    return {word[:n] for word in words for n in range(least, min(len(word), most) + 1)} | {w + WHOLE for w in words if len(w) < least}


def learn_lexicon(texts: Iterable[tuple[str, int]], least: int = 4, most: int = 12, support: int = 3, odds: float = 30.0) -> ToxicLexicon:
    """Learn from (text, 0 or 1) pairs.

    An entry is the shortest word beginning of ``least`` to ``most`` letters
    that at least ``support`` toxic texts contain and whose share among toxic
    texts is ``odds`` times its share among the others; shorter words count whole. Its weight is the
    logarithm of that ratio. A two-word phrase with an entry that only other
    texts contain, at least ``support`` of them, becomes an exception.
    """
    texts = [(t, int(y)) for t, y in texts]
    toxic, clean = [t for t, y in texts if y], [t for t, y in texts if not y]
    seen = Counter(b for t in toxic for b in _beginnings(t, least, most))
    candidates = {b for b, n in seen.items() if n >= support}
    others = Counter(b for t in clean for b in _beginnings(t, least, most) & candidates)
    ratio = {b: (seen[b] + 0.5) / (len(toxic) + 1) / ((others[b] + 0.5) / (len(clean) + 1)) for b in candidates}
    strong = {b for b, r in ratio.items() if r >= odds}
    lexicon = ToxicLexicon({b: math.log(ratio[b]) for b in strong if not any(b[:n] in strong for n in range(least, len(b)))})
    if lexicon.weights:
        phrases = {0: Counter(), 1: Counter()}
        for text, label in texts:
            words = _WORD.findall(fold(text))
            marked = [w + WHOLE in lexicon.weights or any(w[:n] in lexicon.weights for n in range(least, most + 1)) for w in words]
            phrases[label].update({f"{a} {b}" for a, b, x, y in zip(words, words[1:], marked, marked[1:]) if x or y})
        lexicon.exceptions = {p for p, n in phrases[0].items() if n >= support and not phrases[1][p]}
        scorer = Scorer(lexicon)
        found = sorted((scorer.weight(t), y) for t, y in texts)
        # The cut with the fewest wrong labels on the learning texts, half-way between two weights.
        wrong, best = len(clean), (len(toxic) + len(clean) + 1, 0.0)
        for i, (weight, label) in enumerate([(0.0, 0), *found]):
            wrong += (1 if label else -1) if i else 0
            after = found[i][0] if i < len(found) else weight + 1
            if after > weight and wrong < best[0]:
                best = (wrong, (weight + after) / 2)
        lexicon.cut_weight = best[1] or 1.0
    return lexicon


def fit_lexicon(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> ToxicLexicon:
    """Learn from ``doc_id, text`` and ``doc_id, toxic`` rows: whole texts of a bounded sample.

    ``per_label`` documents of each label are taken in the order of a hash of
    ``doc_id``. They are chosen by their ids alone; then only their texts are
    fetched.
    """
    known = labels.where("toxic is not null").join(docs.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    known = known.select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    sample = docs.where("text is not null").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")  # 2 * per_label ids
    found = sample.select("text", "toxic").toArrow()
    return learn_lexicon(zip(found["text"].to_pylist(), found["toxic"].to_pylist()))


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """Score each whole text: ``doc_id, score`` (0 to 1), ``predicted`` (1 from ``CUT`` on).

    Null and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for part in text_slices(batches):
            scores = [scorer.score(t.decode()) for t in part.texts()]
            yield pa.RecordBatch.from_arrays(
                [part.keys, pa.array(scores, pa.float64()), pa.array([int(s >= CUT) for s in scores], pa.int32())],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, score double, predicted int")
