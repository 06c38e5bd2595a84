"""The steps that leave documents out, alone and chained, on small rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cratedig.llm import quality_model, quality_rules, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LISTED = {lang: list(shares) for lang, shares in quality_rules.WORD_SHARES.items()}


def prose(draw, n=120, lang="en", usual=0.2):
    """Made-up words with a language's common ones among them."""
    words = [draw.choice(LISTED[lang]) if draw.random() < usual else "".join(draw.choices("aeionrstl", k=draw.randint(3, 8))) for _ in range(n)]
    return " ".join(w + "." * (i % 12 == 11) for i, w in enumerate(words)).capitalize()


def letters(draw, n=120):
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", 0) for i, t in texts], SCHEMA)


def plain_distance(shares, reference):
    p, q = ([*s, max(0.0, 1 - sum(s))] for s in (shares, reference))
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    return math.sqrt(max(0.0, sum(a * math.log2(a / m) for s in (p, q) for a, m in zip(s, middle) if a > 0) / 2))


def plain_verdict(text):
    words, n = text.split(), len(text)
    classes = [sum(c.isupper() for c in text), sum(c in "0123456789" for c in text), sum(c in quality_rules.SENTENCE_MARKS for c in text)]
    classes += [sum(c in quality_rules.SYMBOLS for c in text), n - sum(map(len, words))]
    counts, found = Counter(words), []
    for lang, listed in quality_rules.WORD_SHARES.items():
        by_word = plain_distance([counts[w] / len(words) for w in listed], list(listed.values()))
        by_class = plain_distance([c / n for c in classes], quality_rules.CLASS_SHARES[lang])
        without = plain_distance([0] * len(listed), list(listed.values()))
        found.append((by_class + by_word) / 2 if by_word <= quality_rules.MAX_WORD_DISTANCE * without else 1.0)
    return min(found)


def test_prose_is_kept_and_random_letters_are_not(spark):
    draw = random.Random(3)
    good = [prose(draw, 120, lang) for lang in LISTED for _ in range(8)]
    bad = [letters(draw) for _ in range(20)] + [re.sub(" ", " ### $$$ ", prose(draw)) for _ in range(5)]
    rows = {r.doc_id: r for r in quality_rules.rule_verdicts(frame(spark, enumerate(good + bad))).collect()}
    for i, text in enumerate(good + bad):
        assert rows[i].distance == pytest.approx(plain_verdict(text), abs=1e-9)
        assert rows[i].kept == (i < len(good)) and not rows[i].base_failed


def test_one_document_of_each_group_stays_whole(spark):
    draw = random.Random(4)
    a, b, c = (prose(draw) for _ in range(3))
    docs = frame(spark, [(5, a), (3, a), (9, b), (9, b), (7, c), (7, None), (None, a), (None, None), (1, None), (2, "")])
    docs = docs.withColumn("_key", F.lit(1)).withColumn("first", F.lit(2)).withColumn("rows", F.lit("x"))
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    # of the two rows with id 7, one without a text links to row 1; the id itself stands for its own group, so it stays
    assert sorted(((r.doc_id or 0), r.text or "") for r in kept.collect()) == sorted([(3, a), (9, b), (7, ""), (0, a), (0, ""), (1, "")])
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_low_scores_are_left_out_with_their_rows(spark):
    draw = random.Random(5)
    docs = frame(spark, [(i, prose(draw) if i % 3 else letters(draw)) for i in range(240)]).withColumn("_score", F.lit("mine"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    kept = quality_model.keep_by_score(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.where("_score = 'mine'").collect()}
    assert len([i for i in ids if i % 3]) >= 155 and len([i for i in ids if not i % 3]) <= 5


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_all_stages_in_turn(spark, tmp_path):
    draw = random.Random(6)
    texts = [(i, prose(draw, 100 + i)) for i in range(120)]
    texts += [(200 + i, texts[i][1]) for i in range(30)] + [(300 + i, letters(draw)) for i in range(30)] + [(400, None), (401, "short"), (402, prose(draw, 3000))]
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i < 300)) for i, _ in texts], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[r.doc_id].append(r)
    assert set(pieces) <= {*range(120), 402} and len(pieces) >= 115 and len(pieces[402]) > 1
    rooms = defaultdict(list)
    for r in (r for rows in pieces.values() for r in rows):
        rooms[r.sequence_id].append((r.offset, r.length))
    for room in rooms.values():
        ends = [0]
        for offset, length in sorted(room):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
