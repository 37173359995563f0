"""Fingerprint groups, phrases and source vocabularies against plain versions, over small made-up tables."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from logtrawl.llm import fingerprint_groups, phrases, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, key string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Prose of few words in several languages and sources, with copies and odd rows."""
    pick = random.Random(11)
    names = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 5))) for _ in range(60)]
    weights = [1 / (i + 1) for i in range(60)]

    def prose(n):
        ends = pick.choices([" ", "  ", "\t", ", ", ". ", "\n", " A", "\r\n", "-"], [30, 1, 1, 2, 2, 1, 1, 1, 1], k=n)
        return "".join(w + e for w, e in zip(pick.choices(names, weights, k=n), ends))

    base = prose(400).split(" ")
    texts = [prose(pick.randint(1, 120)) for _ in range(120)]
    texts += [" ".join([*base[:i], "neu", *base[i + 1 :]]) for i in range(0, 300, 7)]
    texts += [texts[4]] * 12 + [None, "", "  \t", "x", "x y", "X  Y", "...", "12 34", "日本語 " * 40, prose(30_000), "\x00 a\x00b"]
    langs, sources = ["en", "de", None, ""], ["web", "web", "web", "mail", "日", None]
    out = [(i, t, pick.choice(langs), pick.choice(sources), i, "k") for i, t in enumerate(texts)]
    return out + [(900, "12", "xx", "a", 1, "k"), (901, None, "xx", "b", 1, "k"), (902, "une fois", "yy", "a", 1, "k")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups(docs, rows):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups.fingerprint_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len({r[1] for r in rows})


def test_long_text_is_fingerprinted_in_runs(monkeypatch):
    text = " ".join(f"w{i % 700}" for i in range(5000)).encode()
    whole = fingerprint_groups.fingerprint(text)
    monkeypatch.setattr(fingerprint_groups, "word_runs", lambda t: (t[i : i + 1].split() for i in []) if not t else iter([[w] for w in t.split()]))
    assert fingerprint_groups.fingerprint(text) == whole == plain_fingerprint(text.decode())


def test_close_fingerprints_share_a_key():
    pick = np.random.default_rng(3)
    some = pick.integers(0, 1 << 64, 300, dtype=np.uint64)
    flips = [0, *(1 << a for a in range(64)), *(1 << a | 1 << b for a, b in itertools.combinations(range(64), 2))]
    row, key = fingerprint_groups.fuzzy_keys(some)
    own = defaultdict(set)
    for r, k in zip(row.tolist(), key.tolist()):
        own[r].add(k)
    assert max(map(len, own.values())) <= 18
    for flip in flips:
        row, key = fingerprint_groups.fuzzy_keys(some ^ np.uint64(flip))
        met = {r for r, k in zip(row.tolist(), key.tolist()) if k in own[r]}
        assert len(met) == len(some)


def test_many_close_fingerprints_stay_linked(spark):
    """All values of ten bits around one fingerprint: far more than are compared in pairs."""
    values = [(i << 20,) for i in range(1024)] + [(7 << 40,), (-1,)]
    links = fingerprint_groups.similar_fingerprints(spark.createDataFrame(values, "fingerprint long")).collect()
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    group = {v: v for v, in values}
    for _ in range(12):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert Counter(group.values()) == {0: 1024, 7 << 40: 1, -1: 1}
    assert len(links) < 1024 * 65


def plain_phrases(rows, longest, least, percent, kept):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if not any(len(q) > len(p) and 100 * b >= percent * a and f" {' '.join(p)} " in f" {' '.join(q)} " for q, b in often.items()):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:kept], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest, least, percent, kept", [(3, 10, 50, 2000), (4, 5, 80, 25), (2, 300, 50, 10)])
def test_phrases(docs, rows, longest, least, percent, kept):
    got = phrases.mine_phrases(docs, longest, least, percent, kept)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, longest, least, percent, kept)


def test_phrases_whose_hashes_collide_are_counted_apart(docs, rows, monkeypatch):
    """With hashes of two values only, every run of words collides with many others."""
    real = phrases.word_runs_of

    def colliding(*args):
        words, row, runs = real(*args)
        for run in runs:
            run.hashes = run.hashes & np.uint64(1 << 63)
        return words, row, runs

    monkeypatch.setattr(phrases, "word_runs_of", colliding)
    cells = np.array([1, 1 << 39], np.uint64)
    assert phrases._bucket(cells, 8).tolist() == [0, 4]
    texts = phrases.mine_phrases(docs, 3, 10, 50, 2000)
    assert sorted(map(tuple, texts.collect())) == plain_phrases(rows, 3, 10, 50, 2000)


def plain_divergence(rows, least_docs, kept):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, seen in documents.items():
        terms = [t for t, n in seen.items() if n >= least_docs]
        groups = {s: {t: u[t] for t in terms} for (own, s), u in uses.items() if own == lang}
        groups[None] = {t: sum(u[t] for u in groups.values()) for t in terms}
        share = {s: {t: 1 + 10**9 * (u[t] + 1) // (sum(u.values()) + len(terms)) for t in terms} for s, u in groups.items()}
        for s, p in share.items():
            if s is None:
                continue
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in terms), o.encode()) for o, q in share.items() if o not in (s, None)]
            q = share[None]
            typical = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in terms if groups[s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:kept])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells, bucket, held", [(1 << 21, 20_000, 1_000_000), (9, 7, 50)])
def test_source_divergence(docs, rows, monkeypatch, cells, bucket, held):
    for name, value in {"MATRIX_CELLS": cells, "BUCKET_TERMS": bucket, "HELD_TERMS": held}.items():
        monkeypatch.setattr(source_divergence, name, value)
    got = source_divergence.source_divergence(docs, 3, 20)
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 3, 20)


def test_shares_of_large_counts_are_exact():
    counts, totals = np.array([1, 10**15, 7 * 10**12 + 3, 5]), np.array([9 * 10**15, 10**15, 8 * 10**15 + 1, 7])
    assert source_divergence.scaled_share(counts, totals).tolist() == [1 + 10**9 * c // t for c, t in zip(counts.tolist(), totals.tolist())]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert not fingerprint_groups.fingerprint_groups(none).collect()
    assert not phrases.mine_phrases(none).collect()
    assert not source_divergence.source_divergence(none).collect()
