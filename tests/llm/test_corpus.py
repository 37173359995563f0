"""Corpus operators against plain versions, over small tables made for each test."""

import hashlib
import itertools
import os
import random
import re
import string
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from logtrawl.llm import (
    byte_pairs, class_ngrams, decontaminate, jaccard_join, language_id, neighbours, repeated_text, sharding, token_files, toxicity, word_tokenizer,
)

SCHEMA = "doc_id long, text string, n_words string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, a shared passage, and odd rows."""
    pick = random.Random(5)
    names = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(400)]

    def prose(n):
        return " ".join(pick.choices(names, k=n))

    passage, base = prose(40), prose(90).split()
    out = [prose(pick.randint(1, 150)) for _ in range(40)]
    out += [f"{prose(60)} {passage}\n{prose(5)}" for _ in range(6)]
    out += [" ".join([*base[:i], "neu", *base[i + 1 :]]) for i in range(0, 90, 6)]
    out += [out[3], out[3].upper(), None, "", "   ", "x", "a b c", "12 ... 34", prose(4000), "é" * 80, "日本語 " * 30]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in texts], SCHEMA).repartition(3)


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_near_duplicate_groups(docs, texts):
    sets = {}
    for i, text in texts:
        w = words(text)
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = rows_of(jaccard_join.near_duplicate_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_small_sets_link_at_a_lower_limit(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e f"), (3, "b c d e f g"), (4, "v w x y z")]
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=50)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_parity_bits_never_overstate_a_difference():
    pick = np.random.default_rng(4)
    for n in (0, 1, 40, 900):
        a, b = (set(pick.integers(0, 1500, n).tolist()) for _ in range(2))
        bits = [np.frombuffer(jaccard_join.parity_bits(np.array(sorted(x), np.uint64)), np.uint8) for x in (a, b)]
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= len(a ^ b)


def test_repeated_text(docs, texts):
    first = {}
    raw = {i: (t or "").encode() for i, t in texts}
    for i, text in raw.items():
        for a in range(len(text) - 49):
            first.setdefault(text[a : a + 50], i)
    got = rows_of(repeated_text.remove_repeats(docs))
    for i, text in raw.items():
        gone = bytearray(len(text))
        for a in range(len(text) - 49):
            if first[text[a : a + 50]] < i:
                gone[a : a + 50] = b"\1" * 50
        assert bytes(got[i]["kept"]) == bytes(c for c, g in zip(text, gone) if not g)
        assert got[i]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))


def test_contamination(spark, docs, texts):
    items = [(1, " ".join(words(texts[2][1])[:20])), (2, texts[41][1]), (3, "a b c"), (4, None), (5, "...")]
    got = rows_of(decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in texts:
        w, hit, found = cut.findall(lower(text)), set(), set()
        for item, question in items:
            q = cut.findall(lower(question))
            n = min(13, len(q))
            windows = {tuple(q[a : a + n]) for a in range(len(q) - n + 1)} if n else set()
            places = [a for a in range(len(w) - n + 1) if tuple(w[a : a + n]) in windows]
            hit |= {a + b for a in places for b in range(n)}
            found |= {str(item)} if places else set()
        want = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["n_items"], got[i]["items_sha256"]) == want


def test_class_ngram_scores(docs, texts):
    from collections import Counter

    got = rows_of(class_ngrams.score_documents(docs, docs["doc_id"] % 5 != 0))
    counts = Counter(w for i, t in texts if i % 5 for w in [*words(t), "\n"])
    total = sum(counts.values())
    for i, text in texts:
        own = [*words(text), "\n"]
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0


def test_rare_words_are_classed_by_their_neighbours(spark):
    pick = random.Random(4)
    # Two kinds of made-up words take turns; the rare ones "varo" and "woro" end alike, but each stands for one kind.
    kinds = [["ka", "ke", "ki"], ["sol", "sul", "sal"]]
    rows = [" ".join(pick.choice(kinds[i % 2]) for i in range(20)) for _ in range(200)]
    rows += ["sol varo sul", "sal varo sol", "ka woro ki", "ke woro ka"] * 2
    asked = ["sul varo sal", "sul woro sal", "ki varo ke", "ki woro ke"]
    table = spark.createDataFrame([(i, t, "") for i, t in enumerate(rows + asked)], SCHEMA)
    got = rows_of(class_ngrams.score_documents(table, table["doc_id"] < len(rows), frequent=7, classes=3))
    usual, odd, odder, other = (got[len(rows) + i]["score"] for i in range(4))
    assert usual > odd + 1 and other > odder + 1


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((6, 6))
    pairs[:3, 3:] = pairs[3:, :3] = [[30, 7, 9], [12, 5, 3], [8, 4, 2]]
    own = class_ngrams.exchange_clusters(pairs, 2)
    assert len(set(own[:3])) == len(set(own[3:])) == 1 and own[0] != own[3]


def test_long_words_merge_as_in_the_library():
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    letters = ["ab", "the", "=-", "天地人", "abcdefghijklmnopqrstuvwxyz", string.ascii_letters]
    words = ["".join(draw.choices(of, k=draw.randint(60, 250))) for of in letters * 8]
    words += ["a" * 100_001, "=" * 777, "thequickfox" * 500, "".join(draw.choices(string.ascii_letters, k=200_000))]
    pieces = [w.encode() for w in words]
    for piece, ids in zip(pieces, byte_pairs.BytePairs(ranks).encode(pieces)):
        if len(piece) < 50_000:
            assert ids.tolist() == library._encode_single_piece(piece)
        assert library.decode_bytes(ids.tolist()) == piece


def test_byte_pairs_match_the_library(docs, texts):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = rows_of(byte_pairs.encode_documents(docs, ranks))
    for i, text in texts:
        assert got[i]["ids"] == library.encode_ordinary(text or "")
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    odd = ["a   b", " \n  x \t y", "it's  'll", "　 　x", "  "]
    codec = byte_pairs.TextCodec(ranks, byte_pairs.SPLIT_PATTERN)
    assert [i.decode() for i, _ in codec(odd)] == [",".join(map(str, library.encode_ordinary(t))) for t in odd]


def test_byte_pairs_take_a_large_batch_in_parts():
    sizes = []

    def codec(parts):
        sizes.append(sum(map(len, parts)))
        return [(b"1,2", b"ab") for _ in parts]

    batch = pa.RecordBatch.from_arrays([pa.array(range(12)), pa.array(["word " * 60_000] * 12)], names=["doc_id", "text"])
    found = pa.Table.from_batches(byte_pairs._encoded(codec, [batch], True))
    assert found["doc_id"].to_pylist() == list(range(12)) and found["ids"][11].as_py() == [1, 2]
    assert sum(sizes) == 12 * 300_000 and max(sizes) <= 1 << 20


def test_near_duplicates_hash_small_parts_of_a_batch(monkeypatch):
    sizes, hashes = [], jaccard_join.word_hashes
    monkeypatch.setattr(jaccard_join, "word_hashes", lambda part: sizes.append(len(part.data)) or hashes(part))
    batch = pa.RecordBatch.from_arrays([pa.array(range(12)), pa.array(["some word " * 30_000] * 12)], names=["doc_id", "text"])

    class Rows:
        def mapInArrow(self, task, schema):
            return pa.Table.from_batches(task([batch]))

    found = jaccard_join._signatures(Rows(), 5)
    assert found["doc_id"].drop_null().to_pylist() == list(range(12)) and found["n"].drop_null().to_pylist() == [2] * 12
    assert sum(sizes) == 12 * 300_000 and max(sizes) <= 1 << 20


def test_token_files(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = word_tokenizer.word_encoder(file.read())
    files = token_files.write_token_files(docs, encoder, 1, token_files.token_folder(docs), file_ids=500)
    got, library, start = rows_of(token_files.read_token_files(files)), Tokenizer.from_file(path), 0
    for i, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_word_encoder_keeps_the_first_words_when_its_memory_is_full(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = word_tokenizer.WordEncoder(file.read(), 2)
    learned, learn = [], encode._learn
    monkeypatch.setattr(word_tokenizer, "CACHED_WORDS", 6)
    monkeypatch.setattr(encode, "_learn", lambda words: learned.extend(words) or learn(words))
    texts = [b"the", b"of the", b"rare the of", b"words of", b"come the", b"once of", b"each the of", b"rare words"]
    found = [encode([t])[0] for t in texts]
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u2").tolist() == encode.tokenizer.encode(text.decode(), add_special_tokens=False).ids
    assert learned.count(b"the") == learned.count(b"of") == 1 and learned.count(b"words") == 2 and len(encode.known) <= 6


def test_word_encoder_only_merges_words_of_accented_letters():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = word_tokenizer.WordEncoder(file.read(), 2)
    library, whole = encode.tokenizer, []

    def encode_batch_fast(words, **options):
        whole.extend(words)
        return library.encode_batch_fast(words, **options)

    encode.tokenizer = SimpleNamespace(encode_batch_fast=encode_batch_fast, model=library.model)
    text = "straße déjà, señor àÿ÷ß Été l'été e\u0301t жук ½"
    assert np.frombuffer(encode([text.encode()])[0], "<u2").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sorted(whole) == sorted([",", "àÿ÷ß", "Été", "l'été", "e\u0301t", "жук", "½"])


def test_elias_fano_round_trip():
    pick = np.random.default_rng(3)
    for n, top in ((1, 1), (700, 5), (1000, 10**9), (3000, 2**40)):
        values = np.sort(pick.integers(0, top, n))
        found = token_files.EliasFano.encode(values)
        assert (found.decode() == values).all() and [found.select(i) for i in range(0, n, 97)] == values[::97].tolist()


def test_shards(docs, texts):
    got = sharding.shard_documents(docs, 4).collect()
    assert sorted(r["doc_id"] for r in got) == [i for i, _ in texts]
    for s in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))
    for sizes, shards in (([3, 1, 4, 1, 5, 9, 2, 6], 3), ([100, 1, 1, 1], 3), ([], 2), ([7], 4)):
        cuts = sharding.cut_groups(sizes, shards)
        best = min(
            max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes))))
            for c in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        )
        assert max((sum(x for x, c in zip(sizes, cuts) if c == s) for s in range(shards)), default=0) == best


def test_languages(spark, docs):
    pick = random.Random(1)
    kinds = {"aa": ["the", "that", "thing"], "bb": ["und", "das", "über"]}  # made-up languages
    rows = [(i, " ".join(pick.choices(kinds[k], k=20)), k) for i, k in enumerate(["aa", "bb"] * 30)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "the thing that"), (2, "ÜBER DAS"), (3, None), (4, "12 !?"), (5, "")]
    got = rows_of(language_id.predict_languages(spark.createDataFrame(asked, "doc_id long, text string"), model))
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    nothing = language_id.fit_language_model(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r["lang_pred"] for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}


def test_pipeline_keeps_text_of_unlabelled_corpora(spark):
    rows = [(1, "the quiet lake", None), (2, "日本語", None), (3, "12 !?", None), (4, None, None), (5, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(rows_of(corpus_pipeline.identify_language(spark, table, ""))) == {1, 2}


def test_pipeline_keeps_rows_without_an_id(spark, tmp_path):
    spark.createDataFrame([(1, "a question that no document has")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "one quiet day by the lake", "en"), (None, "another day in the hills", "en"), (None, "a third one at home", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
    assert sorted(r["text"] for r in table.collect()) == sorted(t for _, t, _ in rows)
    assert byte_pairs.encode_documents(table, {bytes([i]): i for i in range(256)}).count() == 3


def test_toxicity():
    # "grumbold" stands for an insult; the texts are made up for this test.
    clean = [f"a quiet day number {i} by the lake" for i in range(80)] + ["grumbold cheese from the shop"]
    lexicon = toxicity.learn_lexicon([(f"you grumbold {i}", 1) for i in range(20)] + [(t, 0) for t in clean])
    scorer = toxicity.Scorer(lexicon)
    assert scorer.score("You GRUMB0LD") >= toxicity.CUT > scorer.score("a quiet lake") == scorer.score("") == 0
    lexicon.exceptions = {"grumbold cheese"}
    assert toxicity.Scorer(lexicon).score("grumbold cheese") == 0


def test_neighbours(spark):
    pick = np.random.default_rng(2)
    vectors = pick.standard_normal((600, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=10, cell_rows=100).collect()
    found, wanted = 0, 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10].tolist()
        found += len(set(best) & {r["vec_id"] for r in got if r["query_id"] == q})
        wanted += 10
    assert found >= 0.9 * wanted and {r["query_id"] for r in got} == set(range(0, 600, 100))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.near_duplicate_groups(empty).count() == 0
    assert repeated_text.remove_repeats(empty).count() == 0
    assert class_ngrams.score_documents(empty, empty["doc_id"] > 0).count() == 0
    assert sharding.shard_documents(empty, 4).count() == 0
    assert decontaminate.contamination(empty, empty.selectExpr("doc_id item_id", "text")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
