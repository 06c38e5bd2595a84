"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents and gaps are worked on by size, of which there are no more than the sequence length. In each round, the longest
documents still without a place look up the next larger gap. Documents of one length are told apart by rank: the first
takes the first such gap, and so on. The gaps are then updated, and the next round follows. What comes out is a short
plan of rank ranges. Each document then finds its own place in it by a successor search, wherever it is stored.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.ranks import number_within
from cratedig.llm.transducer import BYTE_SPLIT, Parts
from cratedig.llm.workers import shared, slices, table, tokenizer_file
from cratedig.session import Materializer, ensure_importable

RANKS = "byte_bpe_50k.tiktoken"
SPECIAL = "<|endoftext|>"
SEQUENCE = 1024
END = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Tokenizer:
    """Token ids of whole texts; what follows a space is looked up where it was seen before."""

    def __init__(self, ranks: bytes):
        ids = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        library = tiktoken.Encoding("ranks", pat_str=BYTE_SPLIT, mergeable_ranks=ids, special_tokens={SPECIAL: len(ids)})
        self.encode, self.plain = library.encode, library.encode_ordinary
        self.after_space = Parts(lambda part: array("I", self.plain(" " + part)).tobytes())

    def ids(self, text: str) -> bytes:
        if SPECIAL in text:
            return array("I", self.encode(text, allowed_special="all")).tobytes()
        first, *rest = text.split(" ")
        if any(not x or x[0].isspace() for x in rest):  # a run of white space is split as a whole
            return array("I", self.plain(text)).tobytes()
        return array("I", self.plain(first)).tobytes() + b"".join(map(self.after_space.__getitem__, rest))


def token_pieces(docs: DataFrame, ranks: bytes, sequence: int = SEQUENCE, end: int = END) -> DataFrame:
    """Documents as pieces of at most ``sequence`` tokens: doc_id, piece from 0, start, length and the ids' checksum.

    Each text is tokenized whole and followed by the id ``end``. Only a longer document is cut; its first piece takes
    what the full ones leave. A null text counts as empty, which gives one piece with the end id alone.
    """
    ensure_importable(docs.sparkSession)
    tokenizer = shared(docs.sparkSession, ranks, Tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = tokenizer().ids, end.to_bytes(4, "little")
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + last
                total = len(ids) // 4
                cuts = [0, *range(total % sequence or sequence, total + 1, sequence)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def best_fit_plan(counts: dict[int, int], sequence: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), in that order: from that rank on, pieces of that length go to
    successive sequences at that offset. ``counts`` has the number of pieces of each length."""
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(sequence + 1)]  # gap -> (first sequence, number of sequences)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        gap = length
        while left:
            while gap <= sequence and not gaps[gap]:
                gap += 1
            if gap > sequence:  # no sequence has room: open as many as these pieces fill
                new = -(-left // (sequence // length))
                gaps[sequence].append((opened, new))
                opened += new
                gap = length
                continue
            first, number = gaps[gap].pop()
            taken = min(left, number)
            plan.append((length, rank, first, sequence - gap))
            if taken < number:
                gaps[gap].append((first + taken, number - taken))
            gaps[gap - length].append((first, taken))
            rank, left = rank + taken, left - taken
            gap = length
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. ``pieces`` must be stored, as it is read more than once.

    The driver and the workers hold the number of pieces of each length and the plan. Both are bounded by ``sequence``,
    whatever the number of documents.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 0 < length <= sequence for length in counts):
        raise ValueError("pieces must have 1 to `sequence` tokens")
    plan = best_fit_plan(counts, sequence)
    columns = pieces.columns
    ranked = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_rank").select(*columns, "_rank")
    at, limit = columns.index("length"), 1 << 52
    keys = plan[:, 0] * limit + plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(at).to_numpy(), batch.column(len(columns)).to_numpy()
            row = np.searchsorted(keys, length * limit + rank, "right") - 1
            places = [pa.array(plan[row, 2] + rank - plan[row, 1]), pa.array(plan[row, 3])]
            yield pa.record_batch([*batch.columns[:-1], *places], names=[*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks: bytes, sequence: int = SEQUENCE) -> DataFrame:
    """All documents packed into as few sequences as best-fit gives: one row per piece with its sequence and offset."""
    stored = Materializer(docs.sparkSession, "pieces")(token_pieces(docs, ranks, sequence))
    return pack(stored, sequence)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file(RANKS, tokenizers))
