"""Which tokens of two tokenizers stand for the same bytes.

Both encode a text with a space before it. Where a token of each ends at the same byte there is a shared cut. Texts are
first divided before single spaces, where neither tokenizer ever joins anything. Such a part is halved at a shared cut near
its middle, and so are the halves; an interval without a shared cut is a group. Parts seen before are looked up.

How often two tokens meet is counted over all documents. The most frequent pairs, of bounded number, are sent to the tasks;
rows of the others go through a join, and there are few of them for each pair.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cratedig.llm.transducer import BLOCK, BYTE_SPLIT, Learned, blocks, uncollected
from cratedig.llm.workers import shared, slices, stretches, table, tokenizer_file
from cratedig.session import Materializer, ensure_importable

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
SENT = 1 << 20  # pairs sent to the tasks, at most
HELD = 1 << 22  # pairs that a task adds up before it passes them on

_CUT = re.compile(r"(?<! )(?= \S)")
_IRREGULAR = re.compile(r" (?:\s|\Z)")
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the ascending places ``a`` are also in ``b``; the last ones must be equal.

    Each interval is halved at a shared place near its middle, which is looked for by bisection, first in the middle and
    then in ever wider surroundings. All intervals of one level are worked on together. One without such a place is done.
    """
    low, high, reach = np.array([0]), np.array([a.size]), np.array([0])
    cuts = [np.array([a.size - 1])]
    while low.size:
        middle = (low + high - 2) // 2
        first, last = np.maximum(middle - reach, low), np.minimum(middle + reach, high - 2)
        at = stretches(first, last - first + 1)
        interval = np.repeat(np.arange(low.size), last - first + 1)
        hit = b[np.searchsorted(b, a[at])] == a[at]
        found = np.full(low.size, -1)
        found[interval[hit]] = at[hit]
        cut, wider = found >= 0, (found < 0) & ((first > low) | (last < high - 2))
        place = found[cut] + 1
        cuts.append(found[cut])
        reach = np.r_[np.zeros(2 * place.size, np.int64), 2 * reach[wider] + 1]
        low, high = np.r_[low[cut], place, low[wider]], np.r_[place, high[cut], high[wider]]
        open_ = high - low > 1
        low, high, reach = low[open_], high[open_], reach[open_]
    return np.sort(np.concatenate(cuts))


class Strings:
    """Byte strings by number, written one after another without a loop."""

    def __init__(self, strings: list[bytes]):
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(strings), np.uint8)

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        return self.bytes[stretches(self.starts[numbers], self.sizes[numbers])]


class Aligner:
    """Aligns the parts of texts. A part's result is None if a tokenizer doesn't give its bytes back."""

    def __init__(self, files: tuple[bytes, bytes]):
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, files[0].splitlines())}
        self.encode_a = tiktoken.Encoding("a", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pieces = SentencePieceProcessor(model_proto=files[1])
        self.encode_b = pieces.encode
        tokens_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens_a[i] = token
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        tokens_b = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.tokens = [Strings(tokens_a), Strings(tokens_b)]
        self.n_a, self.n_b = len(tokens_a), len(tokens_b)
        # each id as text, within its side of a group and at that side's end
        self.texts = Strings([b"%d%b" % (i, end) for n, last in ((self.n_a, b"|"), (self.n_b, b";")) for i in range(n) for end in (b",", last)])
        self.parts = Learned(self._learn)

    def _learn(self, parts: list[str]) -> list[tuple | None]:
        """For each part its numbers of tokens and groups, the groups as text, and the linked pairs."""
        raw = [(" " + part).encode() for part in parts]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ids, counts, whole = [], [], np.ones(len(parts), bool)
        for tokens, found in zip(self.tokens, ([self.encode_a(" " + p) for p in parts], self.encode_b(parts, num_threads=1) if parts else [])):
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int64, counts[-1].sum()))
            whole &= np.bincount(np.repeat(np.arange(len(parts)), counts[-1]), tokens.sizes[ids[-1]], len(parts)) == sizes
        (a, b), (in_a, in_b) = ([i[np.repeat(whole, c)] for i, c in zip(ids, counts)], [c[whole] for c in counts])
        text = np.frombuffer(b"".join(compress(raw, whole)), np.uint8)
        same = (self.tokens[0].joined(a) == text) & (self.tokens[1].joined(b) == text)
        if not same.all():
            whole[np.flatnonzero(whole)[np.repeat(np.arange(in_a.size), sizes[whole])[~same]]] = False
            return [found for one, ok in zip(parts, whole) for found in (self._learn([one]) if ok else [None])]
        if not a.size:
            return [None] * len(parts)

        ends_a, ends_b = np.cumsum(self.tokens[0].sizes[a]), np.cumsum(self.tokens[1].sizes[b])
        cut_a = shared_cuts(ends_a, ends_b)
        cut_b = np.searchsorted(ends_b, ends_a[cut_a])
        last_a, last_b = np.zeros(a.size, np.int64), np.zeros(b.size, np.int64)
        last_a[cut_a] = last_b[cut_b] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        mixed = np.empty(a.size + b.size, np.int64)  # the tokens of each group: those of A, then those of B
        mixed[np.arange(a.size) + np.r_[0, cut_b + 1][group_a]] = 2 * a + last_a
        mixed[np.arange(b.size) + cut_a[group_b] + 1] = 2 * (self.n_a + b) + last_b
        written = self.texts.joined(mixed).tobytes()

        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.r_[True, ends[1:] != ends[:-1]]]  # up to each of them, one pair of tokens overlaps
        pairs = (a[np.searchsorted(ends_a, ends)] * self.n_b + b[np.searchsorted(ends_b, ends)]).tobytes()

        border = np.cumsum(sizes[whole])
        at_text = np.cumsum(self.texts.sizes[mixed])[np.cumsum(in_a + in_b) - 1].tolist()
        at_pair = (8 * (np.searchsorted(ends, border) + 1)).tolist()
        n_groups = np.diff(np.searchsorted(ends_a[cut_a], border) + 1, prepend=0).tolist()
        texts = (written[x:y] for x, y in zip([0, *at_text], at_text))
        links = (pairs[x:y] for x, y in zip([0, *at_pair], at_pair))
        found = zip(in_a.tolist(), in_b.tolist(), n_groups, texts, links)
        return [next(found) if ok else None for ok in whole.tolist()]

    @staticmethod
    def _divided(text: str) -> list[str]:
        """The parts of a text that has a space before it; each lacks its first space."""
        if _IRREGULAR.search(text):
            return [part[1:] for part in _CUT.split(text) if part]
        return text[1:].split(" ")

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """Each text's numbers of tokens, groups and links, the hash of its groups, and its pairs with their numbers."""
        short = [self._divided(" " + t) if 0 < len(t) <= BLOCK else [] for t in texts]
        known = self.parts.of(short)
        aligned = [[known(p) for p in parts] for parts in short]
        for text, results in zip(texts, aligned):
            if len(text) > BLOCK:
                results = []
                for block in blocks(" " + text, _CUT):
                    parts = self._divided(block)
                    results += map(self.parts.of([parts]), parts)
            if not results or None in results:
                yield 0, 0, 0, 0, "", b"", b""
                continue
            n_a, n_b, n_groups, groups, pairs = zip(*results)
            keys, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
            digest = hashlib.sha256(b"".join(groups)[:-1]).hexdigest()
            yield sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), digest, keys.astype("<u4").tobytes(), times.astype("<u4").tobytes()


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of them, and the row of each."""
    cells = column.to_pylist()
    return np.frombuffer(b"".join(cells), "<u4").astype(np.int64), np.repeat(np.arange(len(cells)), [len(c) // 4 for c in cells])


def _documents_by_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, docs, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def joined() -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([pairs, *waiting]), return_inverse=True)
        ones = np.ones(place.size - docs.size, np.int64)
        return keys, np.bincount(place, np.concatenate([docs, ones]), keys.size).astype(np.int64)

    for batch in slices(batches):
        waiting.append(_numbers(batch.column(0))[0])
        if sum(map(len, waiting)) > HELD:
            pairs, docs = joined()
            waiting = []
            if pairs.size > HELD:
                yield pa.record_batch([pa.array(pairs), pa.array(docs)], names=["pair", "docs"])
                pairs, docs = pairs[:0], docs[:0]
    pairs, docs = joined()
    yield pa.record_batch([pa.array(pairs), pa.array(docs)], names=["pair", "docs"])


def _least_sent(counts: DataFrame, most: int) -> int:
    """The smallest power of two such that at most ``most`` pairs lie in as many documents or more."""
    steps = counts.groupBy(F.floor(F.log2("docs")).alias("step")).count().orderBy(F.desc("step")).collect()  # 64 rows at most
    least, total = 62, 0
    for row in steps:
        total += row["count"]
        if total > most:
            break
        least = row["step"]
    return 1 << least


def align_tokenizers(docs: DataFrame, ranks: bytes, pieces: bytes, sent: int = SENT) -> DataFrame:
    """How two tokenizers divide each document, and how usual its links between their tokens are.

    ``ranks`` is a rank file's content (tokens A), ``pieces`` that of a piece model (tokens B). A link joins two tokens that
    share a byte. Its count is the number of documents that hold it. ``n_best`` are the links that no other link of the same
    A token outdoes, ``count_sum`` sums the counts over all links. ``groups_sha256`` is a hash of the groups, written as
    ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or not given back byte for byte by both tokenizers has no tokens: its numbers are 0 and its
    hash is empty. Repeated rows count as documents of their own; an empty table gives an empty result; other columns are
    left out.
    """
    ensure_importable(docs.sparkSession)
    keep = Materializer(docs.sparkSession, "alignment")
    aligner = shared(docs.sparkSession, (ranks, pieces), Aligner)
    n_b = SentencePieceProcessor(model_proto=pieces).get_piece_size()
    if n_b * len(ranks.splitlines()) >= 1 << 32:
        raise ValueError("pairs of tokens must fit into 32 bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner().align
        kinds = [*[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary()]
        names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
        with uncollected():
            for batch in slices(batches):
                found = zip(*align([t or "" for t in batch.column(2).to_pylist()]))
                columns = [pa.array(c, k) for c, k in zip(found, kinds)] or [pa.array([], k) for k in kinds]
                yield pa.record_batch([*batch.columns[:2], *columns], names=names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    aligned = keep(rows.mapInArrow(run, ALIGNED))

    met = aligned.select("pairs").mapInArrow(_documents_by_pair, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    met = keep(met.withColumn("a", F.floor(F.col("pair") / n_b)))
    highest = met.groupBy("a").agg(F.max("docs").alias("highest"))  # a row for each token of A at most
    counts = keep(met.join(F.broadcast(highest), "a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best")))
    usual = counts.where(F.col("docs") >= _least_sent(counts, sent)).orderBy("pair").toPandas()
    known = docs.sparkSession.sparkContext.broadcast((usual["pair"].to_numpy("<u4"), usual["docs"].to_numpy(np.int64), usual["best"].to_numpy(bool)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = known.value
        for batch in slices(batches):
            here, row = _numbers(batch.column(1))
            times = _numbers(batch.column(2))[0]
            place = np.minimum(np.searchsorted(pairs, here.astype("<u4")), max(pairs.size - 1, 0))
            found = pairs[place] == here if pairs.size else np.zeros(here.size, bool)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            for total, value in zip(sums, (best, documents)):
                np.add.at(total, row[found], times[found] * value[place[found]])
            ends = np.r_[0, np.cumsum(np.bincount(row[~found], minlength=batch.num_rows))].astype(np.int32)
            rare = pa.StructArray.from_arrays([pa.array(here[~found]), pa.array(times[~found])], ["pair", "times"])
            yield pa.record_batch([batch.column(0), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(ends), rare)], names=["row", "n_best", "count_sum", "rare"])

    kinds = "row long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"
    scored = keep(aligned.select("row", "pairs", "times").mapInArrow(score, kinds))
    rest = scored.select("row", F.inline("rare")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    )
    sums = scored.select("row", "n_best", "count_sum").unionByName(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents under a byte-level and a piece tokenizer."""
    return align_tokenizers(table(spark, folder, "documents"), tokenizer_file(RANKS, tokenizers), tokenizer_file(PIECES, tokenizers))
