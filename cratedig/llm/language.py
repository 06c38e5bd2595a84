"""The language of texts, learned from labelled documents.

A text becomes its letters in lower case, everything else one space, and these become runs of one to three characters in
hash buckets. A bucket weighs more the fewer documents have it (TF-IDF). A multinomial logistic regression is learned by
following the regularised leader: weights that don't earn their L1 penalty stay 0. Every task learns from its own documents,
and the tasks' weights are averaged; a second pass goes on from there. Documents set aside then show how sharp the
probabilities may be. Rarity is counted over all learnable documents, the weights come from a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.workers import slices, table
from cratedig.session import ensure_importable

SHIFT = 17  # of a 32-bit hash
BUCKETS = 1 << 32 - SHIFT
LONGEST = 3  # characters of a run
FOLDS, HELD_OUT = 3, 1  # by crc32 of the id
ASIDE = 10  # one learnable document in so many sets the temperature
SAMPLE = 30_000  # documents that the weights and the temperature are learned from, about
PASSES = 2
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 0.02, 0.02
TEMPERATURES = np.geomspace(0.05, 8, 52)
BLOCK = 1 << 20  # characters read at a time
UNKNOWN = "und"


class Runs:
    """Texts as buckets with how often each occurs."""

    def __init__(self) -> None:
        self.letter = np.array([chr(i).isalpha() for i in range(0x30000)])
        self.spread = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

    def _letters(self, text: str) -> np.ndarray:
        codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), np.uint32)
        letter = self.letter[np.minimum(codes, self.letter.size - 1)]
        kept = letter.copy()
        kept[1:] |= letter[:-1]  # one space after each word
        kept[0] = True
        return np.where(letter, codes, 32)[kept]

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of a text and their numbers; none if it has no letter."""
        total = np.zeros(BUCKETS, np.int64)
        for start in range(0, len(text), BLOCK):
            codes = self._letters(text[start : start + BLOCK])
            if codes.size < LONGEST:  # a space alone
                continue
            mixed, runs = codes * self.spread[0], []
            for length in range(LONGEST):
                if length:
                    mixed = (mixed[:-1] ^ codes[length:]) * self.spread[length]
                runs.append(mixed >> np.uint32(SHIFT))
            total += np.bincount(np.concatenate(runs), minlength=BUCKETS)
        used = np.flatnonzero(total)
        return used, total[used]


class Features:
    """Texts as unit vectors of weighted buckets."""

    def __init__(self, rarity: np.ndarray):
        self.rarity, self.runs = rarity, Runs()

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        buckets, times = self.runs.read(text)
        values = (1 + np.log(times)) * self.rarity[buckets]
        return buckets, values / max(np.sqrt(values @ values), 1e-12)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class Leader:
    """Follows the regularised leader, a document at a time."""

    def __init__(self, weights: np.ndarray):
        self.squares = np.zeros_like(weights)
        self.sums = -weights * (SMOOTH / RATE + L2) - np.sign(weights) * L1  # gives just these weights at first

    def weights(self, buckets: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[buckets]
        beyond = np.sign(sums) * L1 - sums
        return np.where(np.abs(sums) <= L1, 0.0, beyond / ((SMOOTH + np.sqrt(self.squares[buckets])) / RATE + L2))

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(buckets)
        error = _probabilities(values @ weights)
        error[label] -= 1
        slope = np.outer(values, error)
        before = self.squares[buckets]
        after = before + slope**2
        self.sums[buckets] += slope - (np.sqrt(after) - np.sqrt(before)) / RATE * weights
        self.squares[buckets] = after


def fold(doc_id: Column) -> Column:
    """A document's checksum, which deals it to a fold. Rows without an id are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(HELD_OUT))


class Model:
    """What is learned: the languages, the buckets' rarity and weights, and the temperature."""

    def __init__(self, docs: DataFrame):
        known = docs.where(F.col("lang").isNotNull() & (fold(F.col("doc_id")) % FOLDS != HELD_OUT))
        known = known.select(F.col("text").cast("string"), F.col("lang").cast("string"), (F.floor(fold(F.col("doc_id")) / FOLDS) % ASIDE == 0).alias("aside"), F.xxhash64("doc_id").alias("draw"))
        self.languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())  # few: the languages that labels name
        self.rarity = self._rarity(known)
        share = max(1, round(known.count() / SAMPLE))
        known = known.where(F.pmod(F.col("draw"), F.lit(share)) == 0).drop("draw")
        self.weights = np.zeros((BUCKETS, len(self.languages)))
        self.temperature = 1.0
        if self.languages:
            for _ in range(PASSES):
                self.weights = self._learned(known.where("NOT aside"))
            self.temperature = self._temperature(known.where("aside"))

    def _rarity(self, known: DataFrame) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            runs, total, n = Runs(), np.zeros(BUCKETS + 1, np.int64), 0
            for batch in slices(batches):
                for text in batch.column(0).to_pylist():
                    total[runs.read(text or "")[0]] += 1
                    total[BUCKETS] += 1
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "docs"])

        sums = known.select("text").mapInArrow(run, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()
        docs = np.zeros(BUCKETS + 1)
        docs[sums["bucket"].to_numpy(np.int64)] = sums["docs"].to_numpy(np.float64)
        return np.log((1 + docs[-1]) / (1 + docs[:-1])) + 1

    def _learned(self, known: DataFrame) -> np.ndarray:
        """The tasks' weights, averaged by how many documents each learned from. A row per bucket comes back."""
        rarity, start, languages = self.rarity, self.weights, self.languages
        names = [f"w{i}" for i in range(len(languages))]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            features, leader, n = Features(rarity), Leader(start), 0
            label = {name: i for i, name in enumerate(languages)}
            for batch in slices(batches):
                for text, lang in zip(*(c.to_pylist() for c in batch.columns[:2])):
                    buckets, values = features.of(text or "")
                    if buckets.size:
                        leader.learn(buckets, values, label[lang])
                        n += 1
            weights = np.vstack([leader.weights() * n, np.full(len(languages), float(n))])
            used = np.flatnonzero(weights.any(axis=1))
            yield pa.record_batch([pa.array(used), *(pa.array(weights[used, i]) for i in range(len(names)))], names=["bucket", *names])

        parts = known.mapInArrow(run, "bucket long, " + ", ".join(f"{n} double" for n in names))
        sums = parts.groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
        total = np.zeros((BUCKETS + 1, len(names)))
        total[sums["bucket"].to_numpy(np.int64)] = sums[names].to_numpy(np.float64)
        return total[:-1] / np.maximum(total[-1], 1)

    def _temperature(self, aside: DataFrame) -> float:
        """The temperature at which the documents set aside are likeliest."""
        scores, languages = self.scores(), self.languages

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            losses = np.zeros(TEMPERATURES.size)
            score = scores()
            for batch in slices(batches):
                for text, lang in zip(*(c.to_pylist() for c in batch.columns[:2])):
                    if (found := score(text or "")) is not None:
                        losses -= np.log(_probabilities(found / TEMPERATURES[:, None])[:, languages.index(lang)] + 1e-12)
            yield pa.record_batch([pa.array(np.arange(losses.size)), pa.array(losses)], names=["step", "loss"])

        sums = aside.mapInArrow(run, "step long, loss double").groupBy("step").agg(F.sum("loss").alias("loss")).where("loss > 0").orderBy("loss", "step").first()
        return float(TEMPERATURES[sums["step"]]) if sums else 1.0

    def scores(self):
        """Makes, in a task, the function from a text to its score for each language (None without letters)."""
        rarity, weights = self.rarity, self.weights

        def make():
            features = Features(rarity)

            def score(text: str) -> np.ndarray | None:
                buckets, values = features.of(text)
                return values @ weights[buckets] if buckets.size else None

            return score

        return make


def predict_languages(docs: DataFrame) -> DataFrame:
    """Each document's likeliest language and its probability, learned from the same table's ``lang`` column.

    Only documents outside the held-out fold teach, those with a language; only text is an input of a prediction. Texts that
    are null or have no letter get the language ``und`` and the score 0, and so do all texts if nothing could be learned.
    Repeated rows stay; an empty table gives an empty result; other columns are left out.
    """
    ensure_importable(docs.sparkSession)
    model = Model(docs)
    languages, temperature, scores = model.languages, model.temperature, model.scores()

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = scores()
        for texts in parts:
            rows = []
            for text in texts:
                found = score(text or "") if languages else None
                chances = [0.0] if found is None else _probabilities(found / temperature)
                best = int(np.argmax(chances))
                rows.append((UNKNOWN if found is None else languages[best], float(chances[best])))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    rows = docs.select("doc_id", (fold(F.col("doc_id")) % FOLDS == HELD_OUT).alias("held_out"), predict(F.col("text").cast("string")).alias("found"))
    return rows.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of all documents."""
    return predict_languages(table(spark, folder, "documents"))
