"""Token alignment, language prediction and the prefix trie against plain versions, on small rows made up for the tests."""

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from cratedig.llm import alignment, language, prefix_trie, tree_totals
from cratedig.llm.transducer import BYTE_SPLIT
from cratedig.session import Materializer

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def content(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def plain_alignment(texts):
    """Every pair of tokens is compared; groups end where both sides do."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content(alignment.RANKS).splitlines())}
    names = {i: t for t, i in ranks.items()}
    encoding = tiktoken.Encoding("plain", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = SentencePieceProcessor(model_proto=content(alignment.PIECES))
    links, groups, numbers = [], [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        sides = []
        for ids, name in (
            (encoding.encode_ordinary(whole.decode()), names.__getitem__),
            (pieces.encode(text or ""), lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()),
        ):
            side, at = [], 0
            for i in ids:
                side.append((i, at, at := at + len(name(i))))
            sides.append((side, b"".join(map(name, ids))))
        (a, bytes_a), (b, bytes_b) = sides
        if not text or bytes_a != whole or bytes_b != whole:
            a = b = []
        links.append([(x, y) for x, start, end in a for y, from_, to in b if start < to and from_ < end])
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        parts = [[",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        groups.append(";".join("|".join(p) for p in parts))
        numbers.append((len(a), len(b), len(cuts)))
    count = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [
        (*n, len(found), sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for n, found, g in zip(numbers, links, groups)
    ]


@needs_tokenizers
@pytest.mark.parametrize("sent", [0, 40, 1 << 20])
def test_alignment_equals_comparing_all_tokens(spark, sent):
    draw = random.Random(1)
    pieces = list("aabcde  \n\t'sthe0123.,éüßñ \x1c中文👍́İ▁") + ["the ", "<s>", "<|endoftext|>", "    ", "\r\n", "ing"]
    texts = [None, "", " ", "  two  spaces ", "same text", "same text", "a▁b", "x" * 700, "word " * 300]
    texts += ["".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, n_a int").repartition(3)
    got = alignment.align_tokenizers(docs, content(alignment.RANKS), content(alignment.PIECES), sent).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_alignment(texts)


@needs_tokenizers
def test_alignment_of_long_texts_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 50)
    aligner = alignment.Aligner((content(alignment.RANKS), content(alignment.PIECES)))
    texts = ["some words  and more " * 20, "y" * 400]
    short = [tuple(r)[:5] for r in aligner.align(texts)]
    assert short == [(*w[:4], w[6]) for w in plain_alignment(texts)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(empty, content(alignment.RANKS), content(alignment.PIECES)).collect() == []


def test_shared_cuts_are_all_common_places():
    draw = np.random.default_rng(2)
    for _ in range(300):
        a, b = (np.unique(np.r_[draw.integers(0, 200, draw.integers(0, 60)), 200]) for _ in range(2))
        assert a[alignment.shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()


def test_languages_are_predicted_on_held_out_texts(spark):
    draw = random.Random(3)
    syllables = {"xa": ["the", "ing", "and", "er"], "xb": ["der", "sch", "ung", "ei"], "xc": ["que", "eau", "les", "oi"]}
    rows = []
    for i in range(360):
        lang = draw.choice(sorted(syllables))
        text = " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(draw.randint(5, 60)))
        rows.append((i, text, lang, "x"))
    held = {i for i in range(363) if zlib.crc32(str(i).encode()) % 3 == 1}
    # held-out labels are wrong on purpose: they must not matter
    shown = [(i, t, "zz" if i in held else lang, s) for i, t, lang, s in rows]
    odd = [(360, None, "xa", None), (361, "12 .. 3", None, "x"), (362, "", "xb", "x"), (None, rows[0][1], None, None)]
    table = spark.createDataFrame([*shown, *odd], "doc_id long, text string, lang string, score string")
    got = {r["doc_id"]: r for r in language.predict_languages(table).collect()}
    assert {i for i, r in got.items() if r["held_out"]} == held | {None}
    assert sum(got[i]["lang_pred"] == lang for i, _, lang, _ in rows if i in held) >= 0.98 * sum(i in held for i in range(360))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {(got[i]["lang_pred"], got[i]["score"]) for i in (360, 361, 362)} == {("und", 0.0)}
    unlabelled = table.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")
    assert {r["lang_pred"] for r in language.predict_languages(unlabelled).collect()} == {"und"}
    assert language.predict_languages(table.limit(0)).collect() == []


def plain_trie(turns, ids):
    said = {c: [] for c in ids}
    for conv, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        said[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, all_ in said.items():
        for depth in range(len(all_) + 1):
            members[tuple(all_[:depth])].append(conv)
    children, leaves, saved = defaultdict(list), {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (len(path) and (len(members[path]) - 1) * len(path[-1][1].encode()))
        if path:
            children[path[:-1]].append(path)
    return sorted(
        (
            min(found), len(path), min(members[path[:-1]]) if path else -1, len(found), len(children[path]), leaves[path], saved[path],
            hashlib.sha256(",".join(str(c) for c in sorted(found) if len(said[c]) == len(path)).encode()).hexdigest(),
        )
        for path, found in members.items()
    )


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 3)
    draw = random.Random(4)
    turns = []
    for conv in range(60):  # many begin alike; some are equal, some end within others
        length = draw.randint(1, 9)
        turns += [(conv, i or None, "user", draw.choice("aé") if i % 3 == 2 else "same") for i in range(length)]
    turns += [(70, i, None, None) for i in range(40)] + [(71, i, None, None) for i in range(40)]  # a long chain
    turns += [(None, 0, "user", "no conversation")]
    ids = sorted({t[0] for t in turns if t[0] is not None} | {99})
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, depth string").repartition(5)
    conversations = spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long")
    got = prefix_trie.prefix_trie(table, conversations).fillna({"parent_conv_id": -1}).collect()
    assert sorted(map(tuple, got)) == plain_trie(turns, ids)
    assert prefix_trie.prefix_trie(table.limit(0)).collect() == []


def test_subtree_totals_of_any_forest(spark):
    draw = random.Random(5)
    parents = {i: None if i in (0, 200) else i - 1 if i < 120 else draw.randrange(200, i) if i > 200 else draw.randrange(120) for i in range(260)}
    weight, total = {i: draw.randint(0, 9) for i in parents}, Counter()
    for i in parents:
        at = i
        while at is not None:
            total[at] += weight[i]
            at = parents[at]
    children = Counter(parents.values())
    keep = Materializer(spark, "forest")
    tree = keep(spark.createDataFrame([(i, p, children[i], weight[i]) for i, p in parents.items()], "node long, parent long, n_children long, w long"))
    rows = tree_totals.subtree_totals(tree, ["w"], keep).collect()
    assert len(rows) == 260 and {r["node"]: r["w"] for r in rows} == {i: total[i] for i in parents}
