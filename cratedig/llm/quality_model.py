"""Document quality, learned from labels with random-indexing word vectors and a small network.

Every word and every word shape (``Aa.`` for a capitalised word before a full stop) falls into a hash bucket, and each
bucket has a sparse random index vector. A bucket's meaning is the sum of the index vectors next to it, over the whole
corpus. A document is the mean of its buckets' vectors. A network with one hidden layer turns that into a score, whose
sharpness is then set on rows it did not learn from.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.transducer import Parts
from cratedig.llm.workers import slices, table, unused
from cratedig.session import ensure_importable

BUCKETS = 4096  # for words; as many again for shapes
SIZE = 32  # of a vector
SPIKES = 4  # of an index vector, half of them 1 and half -1
SAMPLE = 20_000  # labelled documents that the network learns from, at most
HIDDEN = 24
FOLDS = 5  # one of them, by crc32 of the id, is held out
THRESHOLD = 0.3
REPEAT = 0  # the shape bucket of a word that equals the one before it

_CLASSES = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() else "a" if m[0].islower() else "Aa"), (re.compile(r"\d+"), "0"))


def shape(word: str) -> str:
    if word.isalpha():
        return "a" if word.islower() else "A" if word.isupper() else "Aa"
    for pattern, letter in _CLASSES:
        word = pattern.sub(letter, word)
    return word


def _buckets(word: str) -> int:
    """The word's bucket and its shape's, as one number."""
    plain = zlib.crc32(word.lower().encode()) % BUCKETS
    return plain * BUCKETS + 1 + zlib.crc32(shape(word).encode()) % (BUCKETS - 1)


class Reader:
    """Texts as bucket numbers: words from 0, shapes from ``BUCKETS``."""

    def __init__(self) -> None:
        self.known = Parts(_buckets)

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        words = text.split()
        both = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        plain, shapes = both // BUCKETS, both % BUCKETS
        shapes[1:][both[1:] == both[:-1]] = REPEAT
        return plain, shapes + BUCKETS


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each bucket the places of its spikes and their signs."""
    draw = np.random.default_rng(1)
    places = np.argsort(draw.random((2 * BUCKETS, SIZE)), axis=1)[:, :SPIKES]
    return places, np.where(np.arange(SPIKES) % 2, -1.0, 1.0)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Each bucket's vector: index vectors of its neighbours, summed over all documents and scaled to length 1.

    Tasks add up their own rows first. What comes back is one row per bucket, whatever the size of the corpus.
    """
    ensure_importable(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, (places, signs) = Reader(), index_vectors()
        total = np.zeros(2 * BUCKETS * SIZE)
        for batch in slices(batches):
            pairs = [(ids[1:], ids[:-1]) for text in batch.column(0).to_pylist() for ids in reader.read(text or "")]
            later, earlier = (np.concatenate(side) for side in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
            for here, there in ((later, earlier), (earlier, later)):
                for spike, sign in enumerate(signs):
                    total += sign * np.bincount(here * SIZE + places[there, spike], minlength=total.size)
        table_ = total.reshape(-1, SIZE).astype(np.int64)
        used = np.flatnonzero(table_.any(axis=1))
        yield pa.record_batch([pa.array(used), *(pa.array(table_[used, i]) for i in range(SIZE))], names=["bucket", *names])

    names = [f"v{i}" for i in range(SIZE)]
    parts = docs.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, " + ", ".join(f"{n} long" for n in names))
    sums = parts.groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    vectors = np.zeros((2 * BUCKETS, SIZE))
    vectors[sums["bucket"].to_numpy(np.int64)] = sums[names].to_numpy(np.float64)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)).astype(np.float32)


class Features:
    """Texts as the mean vectors of their words and shapes; all 0 for a text without words."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.reader = vectors, Reader()

    def of(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), 2 * SIZE), np.float32)
        for row, text in enumerate(texts):
            plain, shapes = self.reader.read(text or "")
            if plain.size:
                out[row, :SIZE] = self.vectors[plain].mean(axis=0)
                out[row, SIZE:] = self.vectors[shapes].mean(axis=0)
        return out


class Network:
    """Two layers, trained with Adam on log loss; deterministic for the same rows in the same order."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 1500, batch: int = 512, rate: float = 0.01):
        draw = np.random.default_rng(2)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        held = np.arange(len(y)) % 5 == 4  # for the temperature
        scaled = (x - self.mean) / self.spread
        inner, outer = scaled[~held], y[~held]
        self.weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        self.temperature = 1.0
        for step in range(1, steps + 1 if len(outer) else 1):
            rows = draw.integers(0, len(outer), batch)
            a, goal = inner[rows], outer[rows]
            hidden = np.tanh(a @ self.weights[0] + self.weights[1])
            error = (_probability(hidden @ self.weights[2] + self.weights[3]) - goal) / batch
            back = np.outer(error, self.weights[2]) * (1 - hidden**2)
            slopes = [a.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                slope = slope + 1e-4 * self.weights[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                self.weights[i] = self.weights[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        if held.any():
            logits, goal = self._logits(x[held]), y[held]
            losses = {t: -np.mean(np.log(np.where(goal == 1, p := _probability(logits / t), 1 - p) + 1e-12)) for t in np.geomspace(0.25, 8, 41)}
            self.temperature = float(min(losses, key=losses.get))

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.spread @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _probability(self._logits(x) / self.temperature)


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that is never learned from. Rows without an id do."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def scorer(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE):
    """A function of a text column that gives the probability of ``quality`` 1.

    Word vectors cover all of ``docs``. The network learns from at most ``sample`` labelled rows, those whose ids hash
    lowest, none of them held out. Without any such rows every score is 0.5. Only text is an input of a score.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("quality"))
    chosen = known.groupBy("id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("id"), "id").limit(sample)
    vectors = context_vectors(docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = Features(vectors)
        for batch in slices(batches):
            rows = make.of(batch.column(2).to_pylist())
            yield pa.record_batch([*batch.columns[:2], pa.array([r.tobytes() for r in rows], pa.binary())], names=["id", "quality", "features"])

    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    # at most ``sample`` ids are broadcast, so that texts are picked where they are read
    rows = texts.join(F.broadcast(chosen), "id").select(F.col("id").cast("long"), "quality", "text")
    learned = rows.mapInArrow(features, "id long, quality int, features binary").orderBy(F.xxhash64("id"), "id", "features").limit(sample).toPandas()
    network = None
    if len(learned):
        x = np.frombuffer(b"".join(learned["features"]), np.float32).reshape(-1, 2 * SIZE)
        network = Network(x.astype(np.float64), learned["quality"].to_numpy(np.float64))

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        make = Features(vectors)
        for texts in parts:
            yield pd.Series(network.score(make.of(list(texts))) if network and len(texts) else np.full(len(texts), 0.5))

    return score


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's score, whether it was held out from learning, and the class predicted from ``THRESHOLD`` on.

    Null and empty texts are scored as texts without words. Repeated rows stay, and other columns are left out.
    """
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scorer(docs, labels)(F.col("text").cast("string")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_by_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored below ``THRESHOLD``; all columns stay."""
    score = unused(docs, "_score")
    return docs.withColumn(score, scorer(docs, labels)(F.col("text").cast("string"))).where(F.col(score) >= THRESHOLD).drop(score)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
