"""Each text operator against a plain statement of what it must return, on small rows made up for the tests."""

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cratedig.llm import bpe, chat, embedding_dedup, packing, quality_model, quality_rules, sharding, simhash, token_counts, transducer, url_filter
from cratedig.llm.transducer import BYTE_SPLIT, Encoder, Vocabulary

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")

PIECES = list("aabcde  \n\t'sthe0123.,!—éüßñ \x1c\x85中文👍́ İΣσ\\<>|") + ["the ", "<|endoftext|>", "aaaa", "    ", "\r\n", "ing", "'ll"]
TEXTS = [None, "", " \n", "one", "Same text here twice", "Same text here twice", "x" * 30_000, "word " * 9_000, "naïve — 中文 👍 <|endoftext|> end"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def content(name):
    with open(path(name), "rb") as f:
        return f.read()


def made_up(seed, n, longest=40):
    draw = random.Random(seed)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7, "x") for i, t in enumerate(TEXTS + made_up(5, 40))]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, shard int, n_tokens string").repartition(3).cache()


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def plain_encoding():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content(bpe.RANKS).splitlines())}
    return tiktoken.Encoding("plain", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_encoder_equals_the_libraries_on_random_texts():
    plain, own = plain_encoding(), Encoder(Vocabulary.from_ranks(content(bpe.RANKS)))
    library, other = Tokenizer.from_file(path("byte_bpe_50k.json")), Encoder(Vocabulary.from_json(content("byte_bpe_50k.json")))
    for text in made_up(1, 4000):
        assert numbers(own.encode(text)) == plain.encode_ordinary(text)
        assert numbers(other.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_texts_survive_encoding_and_decoding(docs):
    plain = plain_encoding()
    got = sorted((r["doc_id"], numbers(r["ids"]), r["decoded"]) for r in bpe.encode_and_decode(docs, content(bpe.RANKS)).collect())
    assert got == sorted((i, plain.encode_ordinary(t), t) for i, t in texts_of(docs))


def test_characters_cut_by_a_block_are_put_together():
    data = "aé中👍".encode()
    stream = bpe.Utf8Stream()
    assert "".join(stream.feed(data[i : i + 1]) for i in range(len(data))) + stream.close() == "aé中👍"
    assert stream.feed(b"\xe4") == "" and stream.close() == "�"


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(path(token_counts.WORD_BPE))
    counter = token_counts.TokenCounter(content(token_counts.WORD_BPE))
    for text in made_up(2, 4000):
        assert counter.count_all([text])[0] == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    got = sorted(tuple(r) for r in token_counts.count_tokens(docs, content(token_counts.WORD_BPE), 2048).collect())
    want = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts_of(docs)]
    assert got == sorted((*w, w[2] > 2048) for w in want)


def test_token_counts_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    counter = token_counts.TokenCounter(content(token_counts.WORD_BPE))
    for text in made_up(3, 200):
        whole = counter.count_all([text])[0]
        for size in (1, 3, 7):
            monkeypatch.setattr(token_counts, "CHUNK", size)
            assert counter.count_all([text])[0] == whole
        monkeypatch.undo()


def test_words_of_any_length_are_run_over_in_pieces(monkeypatch):
    draw = random.Random(11)
    texts = ["".join(draw.choices("aethnr" if i % 2 else "a", k=draw.randint(1, 900))) for i in range(60)]
    want = [plain_encoding().encode_ordinary(t) for t in texts]
    monkeypatch.setattr(transducer, "PIECE", 5)
    monkeypatch.setattr(transducer, "SEGMENT", 40)
    monkeypatch.setattr(transducer, "MAX_STATES", 300)
    encoder = Encoder(Vocabulary.from_ranks(content(bpe.RANKS)))
    assert [numbers(ids) for ids in encoder.encode_all(texts)] == want
    assert encoder.transducer.count(texts).tolist() == [len(ids) for ids in want]


def test_conversations_read_back_as_they_were(spark):
    nasty = ["\\### Assistant: </turn> ok", "</turn>", "\\", "\\\\<turn>\\", "<text>", "", None, "x </turn"]
    rows = [(1, i, "assistant" if i % 2 else "user", t, "extra") for i, t in enumerate(nasty)] + [(2, 0, None, "hi", None), (None, None, "user", "z", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(table, content(bpe.RANKS)).collect()}
    for conv in (1, 2, None):
        turns = [((r or ""), (t or "")) for c, _, r, t, _ in rows if c == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        row = got[conv]
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (len(turns), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    for text in filter(None, nasty):
        assert chat.unescape(chat.escape(text)) == text


def test_packing_places_every_token_once(docs):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, content(packing.RANKS)).collect()
    left = Counter((i, tuple(library.encode(t, add_special_tokens=False).ids) + (packing.END,)) for i, t in texts_of(docs))
    want = Counter()
    for (i, ids), n in left.items():
        first = len(ids) % 1024 or 1024
        for piece, start in enumerate([0, *range(first, len(ids), 1024)]):
            part = ids[start : first if piece == 0 else start + 1024]
            want[i, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += n
    assert Counter(tuple(r)[:5] for r in rows) == want
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    total = sum(r["length"] for r in rows)
    assert -(-total // 1024) <= len(places) <= -(-total // 1024) + 1


def test_simhash_equals_comparing_all_pairs(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [draw.choices(words, k=200) for _ in range(12)]
    texts = [None, "", "One two", "one TWO"] + [" ".join(draw.choice(words) if draw.random() < 0.01 else w for w in b) for b in base for _ in range(12)]
    table = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    prints = [simhash.fingerprint(t or "") for t in texts]
    shingles = [" ".join(texts[9].split()[i : i + 4]) for i in range(197)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    assert prints[9] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 197)
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(table).collect()}
    assert got == {i + 10: (f"{p:016x}", root[i] + 10) for i, p in enumerate(prints)}
    kept = simhash.without_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r + 10 for r in root})


def test_prints_within_four_bits_always_share_a_key():
    draw = np.random.default_rng(6)
    golay = simhash.GolayKeys()
    assert len(np.unique(golay.errors)) == 2048

    def keys(prints):
        import pyarrow as pa

        batch = pa.record_batch([pa.array(prints.view(np.int64))], names=["print"])
        rows = pa.Table.from_batches(list(simhash._with_keys([batch])))
        out = {}
        for key, one in zip(rows["key"].to_pylist(), rows["print"].to_numpy().view(np.uint64).tolist()):
            out.setdefault(one, set()).add(key)
        return out

    prints = draw.integers(0, 2**63, 3000, dtype=np.uint64)
    others = prints.copy()
    for row in range(len(others)):
        for bit in draw.choice(64, draw.integers(0, 5), replace=False):
            others[row] ^= np.uint64(1 << int(bit))
    a, b = keys(prints), keys(others)
    assert all(a[x] & b[y] for x, y in zip(prints.tolist(), others.tolist()))


def test_links_within_connect_the_same_groups():
    draw = np.random.default_rng(7)
    prints = np.unique(np.concatenate([c ^ (np.uint64(1) << draw.integers(0, 64, 60, dtype=np.uint64)) for c in draw.integers(0, 2**63, 5, dtype=np.uint64)]))
    a, b = simhash.links_within(prints, 4)
    assert len(a) == len(prints) - 5 and (np.bitwise_count(a ^ b) <= 4).all()


def test_embedding_links_equal_comparing_all_pairs(spark):
    draw = np.random.default_rng(8)
    centers = draw.normal(size=(6, 16))
    vectors = [(c + draw.normal(size=16) * s).tolist() for c in centers for s in (0.05, 0.1, 0.2, 0.2, 0.3)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None, 1.0], [1.0, 2.0], [2.0, 4.0], []]
    table = spark.createDataFrame([(i + 5, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, links int")

    def sound(v):
        return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    n = len(vectors)
    linked = np.zeros((n, n), bool)
    for i, j in combinations(range(n), 2):
        a, b = vectors[i], vectors[j]
        if sound(a) and sound(b) and len(a) == len(b):
            linked[i, j] = linked[j, i] = np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
    root = np.arange(n)
    for _ in range(n):
        root = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
    assert linked.sum() > 20
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_dedup.link_vectors(table).collect()}
    assert got == {i + 5: (int(linked[i].sum()), int(root[i]) + 5, int(root[i]) == i) for i in range(n)}
    assert embedding_dedup.link_vectors(table.limit(0)).count() == 0


def test_tiles_of_vectors_meet_without_being_shuffled_in_pairs(spark, monkeypatch):
    plans = []

    class Recorder(embedding_dedup.Materializer):
        def __call__(self, df):
            plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString()))
            return super().__call__(df)

    monkeypatch.setattr(embedding_dedup, "Materializer", Recorder)
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    angles = np.arange(20) * 0.3  # on a circle each vector links with the next one only, also from tile to tile
    table = spark.createDataFrame([(i, [math.cos(a), math.sin(a)]) for i, a in enumerate(angles.tolist())], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.link_vectors(table).collect()}
    assert got == {i: (1 if i in (0, 19) else 2, 0) for i in range(20)}
    compared = [plan for columns, plan in plans if columns == ["id", "links", "root"]]
    assert len(compared) == 1 and "Exchange" not in compared[0]


def test_linked_vectors_are_those_of_all_products_in_dense_and_sparse_strips():
    draw = np.random.default_rng(9)
    x = np.concatenate([draw.normal(size=(300, 24)), draw.normal(size=24) + draw.normal(size=(300, 24)) * 0.23])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    for a, b, same in ((x, x, True), (x[:350], x[350:], False)):
        expected = (np.triu(a @ b.T, 1) if same else a @ b.T) >= 0.95
        pairs = [pair for i, j in embedding_dedup.linked(a, b, axes, 0.95, same) for pair in zip(i.tolist(), j.tolist())]
        assert len(pairs) > 1000 and sorted(pairs) == list(zip(*(c.tolist() for c in np.nonzero(expected))))


def test_rules_measure_what_plain_python_does(spark, docs):
    prose = "the of and to in is that a word goes here, and then the next one. " * 2 + " ".join(f"some{i} plain words" for i in range(30))
    symbols = " ".join(f"w{i}***%%%" for i in range(80))
    more = spark.createDataFrame([(900, prose), (901, symbols), (902, "a b c d\n\na b c d\n \nx"), (903, "\ta b c a b c a b ")], "doc_id long, text string")
    table = docs.select("doc_id", "text").unionByName(more)
    got = {r["doc_id"]: r for r in quality_rules.rule_verdicts(table).collect()}
    space = " \t\n\x0b\x0c\r"
    for i, text in texts_of(table):
        words = "".join(" " if c in space else c for c in text).split(" ")
        words = [w for w in words if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(j, j + 3)}
        lines = [line for line in text.split("\n") if line.strip(space)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(got[i])[1:7] == (*want, failed), i
    assert got[900]["kept"] and not got[901]["base_failed"] and not got[901]["kept"]
    clashing = docs.withColumn("rules", F.lit(1)).withColumn("_rules", F.lit(2))
    assert quality_rules.keep_by_rules(clashing).columns == clashing.columns


def test_classifier_learns_from_other_folds_only(spark):
    draw = random.Random(9)
    words = ["plain", "words", "go", "here", "and", "there", "more", "text"]
    rows = []
    for i in range(400):
        chosen = draw.choices(words, k=60)
        rows.append((i, " ".join(f"{w}***" for w in chosen) if i % 4 == 0 else " ".join(chosen)))
    table = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    held = {i for i in range(402) if zlib.crc32(str(i).encode()) % 5 == 0}
    # labels of the held-out fold are wrong on purpose: they must not matter
    labels = spark.createDataFrame([(i, int((i % 4 != 0) != (i in held))) for i in range(400)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_model.score_documents(table, labels).collect()}
    assert {i for i, r in got.items() if r["held_out"]} == held
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert sum(got[i]["predicted"] == (i % 4 != 0) for i in held if i < 400) >= 0.95 * len(held)
    assert {r["score"] for r in quality_model.score_documents(table, labels.limit(0)).collect()} == {0.5}


def test_globs_equal_regular_expressions():
    import re

    draw = random.Random(10)
    globs = ["".join(draw.choices(["a", "b", "/", "*", "**", "?", "\\*"], k=draw.randint(1, 9))) for _ in range(60)]
    strings = ["".join(draw.choices("ab/*", k=draw.randint(0, 12))) for _ in range(400)]
    meaning = {"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]", "\\*": "\\*"}
    patterns = [re.compile("".join(meaning.get(t, t) for t in re.findall(r"\\\*|\*\*|.", g))) for g in globs]
    found = url_filter.GlobAutomaton(globs).first_match([s.encode() for s in strings])
    assert found.tolist() == [next((i for i, p in enumerate(patterns) if p.fullmatch(s)), -1) for s in strings]


def test_longest_site_rule_holds(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://WWW.Example.com/en/1?q#x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.org/a.example.com/en/": ("x.org", "/a.example.com/en/", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://spam-farm.org": ("spam-farm.org", "", None, "block"),
        "http://x.net/fr/\n1": ("x.net", "/fr/\n1", "net/fr/", "block"),
    }
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    assert [tuple(r)[1:] for r in url_filter.judge_urls(table).orderBy("page_id").collect()] == list(cases.values())


def test_shards_keep_their_rows_when_one_is_added(spark):
    table = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("slot"))
    table = table.unionByName(table.limit(3)).unionByName(spark.createDataFrame([(None, None, 1)], "doc_id long, text string, slot int"))
    rows = sharding.shard_documents(table, [1.0, 1.0, 2.0]).collect()
    assert len(rows) == 6004 and all(r["grown_shard"] in (r["shard"], 3) for r in rows)
    counts = Counter(r["shard"] for r in rows)
    assert abs(counts[2] / 6004 - 0.5) < 0.03 and abs(counts[0] / 6004 - 0.25) < 0.03
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert {(r["size"], r["text_crc32"]) for r in rows} == {(3, zlib.crc32("é".encode())), (1, 0)}
