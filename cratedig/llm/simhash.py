"""SimHash near-duplicates, found with fuzzy keys from the binary Golay code.

A 64-bit fingerprint is cut into three segments of at most 23 bits. Each 23-bit word lies within three bits of exactly one
codeword. A segment's keys are the codewords nearest to it and to every word one bit away, six at most. Segments that
differ in up to two bits therefore share a key: that of a word between them.

If two fingerprints differ in at most four bits, their two closest segments differ in at most two bits together: one in
none and the other in two at most, or each in one. In both cases they share a pair of keys in which at least one is the
nearest codeword of its segment. So only such pairs are written, about ten for each two segments. Fingerprints that meet
under a pair are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.workers import slices, table, unused
from cratedig.operators.graph import components
from cratedig.session import Materializer, ensure_importable

SHINGLE = 4
MAX_BITS = 4
SEED = 42
BLOCK = 65_536  # shingles counted at a time

SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
GENERATOR = 0b101011100011  # of the cyclic Golay code: x^11+x^9+x^7+x^6+x^5+x+1


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles, repeats included, as an unsigned 64-bit number; 0 if it has no words.

    Words are separated by ASCII white space, and A-Z are lower-cased. A shorter text is one shingle. A bit is 1 if more
    than half of the shingles' hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(size)))), repeat(SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        block = np.fromiter(hashes, "<u8", min(BLOCK, total - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each document. A null text has no words."""
    ensure_importable(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t or "", shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, print long")


class GolayKeys:
    """Codeword numbers near 23-bit words."""

    def __init__(self) -> None:
        words = np.arange(1 << 12, dtype=np.int64)
        self.high, self.low = self._rest(words << 11), self._rest(words & 0x7FF)
        bits = np.int64(1) << np.arange(23)
        patterns = [0, *bits, *(a | b for a in bits for b in bits if a < b)]
        patterns += [a | b | c for a in bits for b in bits if a < b for c in bits if b < c]
        errors = np.array(patterns, np.int64)  # as many as there are remainders: each has its own
        self.errors = np.zeros(1 << 11, np.int64)
        self.errors[self._rest(errors)] = errors
        self.flips = np.array([0, *bits], np.int64)

    @staticmethod
    def _rest(words: np.ndarray) -> np.ndarray:
        """Remainders of division by the generator polynomial; 0 for codewords."""
        rest = words.copy()
        for bit in range(22, 10, -1):
            rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
        return rest

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word a row of codeword numbers, that of the nearest codeword first, and where the row's values are new."""
        around = words[:, None] ^ self.flips
        codes = (around ^ self.errors[self.high[around >> 11] ^ self.low[around & 0x7FF]]) >> 11
        first = codes[:, :1]
        others = np.sort(codes[:, 1:], axis=1)
        new = np.ones(codes.shape, bool)
        new[:, 1:] = others != first
        new[:, 2:] &= others[:, 1:] != others[:, :-1]
        return np.hstack([first, others]), new


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    golay = GolayKeys()
    for batch in slices(batches, 4096):
        prints = batch.column(0).to_numpy().view(np.uint64)
        near = [golay.near((prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)) for at, width in SEGMENTS]
        keys, rows = [], []
        for number, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
            (a, new_a), (b, new_b) = near[i], near[j]
            for left, right, new in ((a[:, :1], b, new_b), (a[:, 1:], b[:, :1], new_a[:, 1:])):
                row, _ = np.nonzero(new)
                keys.append((number << 24 | left << 12 | right)[new])
                rows.append(row)
        yield pa.record_batch([pa.array(np.concatenate(keys)), pa.array(prints[np.concatenate(rows)].view(np.int64))], names=["key", "print"])


def links_within(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``prints`` which steps of at most ``bits`` bits connect, one less than there are members.

    Each print found is compared only with those not yet found, so a dense group costs little more than its size.
    """
    sources, found = [], []
    rest = prints
    while rest.size:
        queue, rest = [rest[:1]], rest[1:]
        while queue and rest.size:
            block = queue.pop()
            for one in block:
                near = np.bitwise_count(rest ^ one) <= bits
                if near.any():
                    queue.append(rest[near])
                    found.append(rest[near])
                    sources.append(np.full(found[-1].size, one))
                    rest = rest[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *sources]), np.concatenate([none, *found])


def _linker(bits: int):
    """Links fingerprints that share a key. Rows come sorted by key; a key's rows may spread over several batches."""

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if keys.size else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, keys.size])
        a, b = [], []
        small = np.repeat(sizes <= 16, sizes)
        k, p = keys[small], prints[small]
        for gap in range(1, min(16, k.size)):
            hit = (k[gap:] == k[:-gap]) & (np.bitwise_count(p[gap:] ^ p[:-gap]) <= bits)
            a.append(p[gap:][hit])
            b.append(p[:-gap][hit])
        for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
            x, y = links_within(prints[start : start + size], bits)
            a.append(x)
            b.append(y)
        none = np.zeros(0, np.uint64)
        return pa.record_batch([pa.array(np.concatenate([none, *x]).view(np.int64)) for x in (a, b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the last key so far
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            cut = int(np.searchsorted(keys, keys[-1], "left"))
            if waiting and (cut or waiting[0][0][0] != keys[0]):
                waiting.append((keys[:cut], prints[:cut]))
                yield links(*map(np.concatenate, zip(*waiting)))
                waiting = []
            elif cut:
                yield links(keys[:cut], prints[:cut])
            waiting.append((keys[cut:], prints[cut:]))
        if waiting:
            yield links(*map(np.concatenate, zip(*waiting)))

    return run


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint (16 hexadecimal digits) and component: the smallest doc_id that links lead to.

    Documents link if their fingerprints differ in at most ``bits`` bits, four at most. Documents with equal fingerprints
    are worked on as one. Texts that are null or have no words share the fingerprint zero and link like any other.
    Repeated rows stay; an empty table gives an empty result; other columns are left out.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the keys find links of at most {MAX_BITS} bits")
    keep = Materializer(docs.sparkSession, "simhash")
    prints = keep(fingerprints(docs, shingle))
    classes = keep(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    keyed = classes.select("print").mapInArrow(_with_keys, "key long, print long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_linker(bits), "a long, b long")
    roots = components(links, keep)
    nodes = classes.join(roots, classes["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    least = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    found = keep(nodes.join(least, "root").select("print", "component_id"))
    return prints.join(found, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest doc_id; all columns stay.

    Of repeated rows with one doc_id, that with the smallest text stays. Rows without doc_id can't be told apart, so they
    all stay. Only ids are compared: documents to leave out, and those that repeat, are few beside the others.
    """
    keep = Materializer(docs.sparkSession, "firsts")
    first, key = F.max(F.col("doc_id") == F.col("component_id")), unused(docs, "_key")
    found = keep(near_duplicates(docs).where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias(key)).agg(first.alias("first"), F.count(F.lit(1)).alias("rows")))
    others, repeated = keep(found.where("NOT first OR rows > 1").select(key)), keep(found.where("first AND rows > 1").select(key))
    same = F.col("doc_id").cast("long") == F.col(key)
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    one_each = docs.join(repeated, same, "left_semi").groupBy("doc_id").agg(F.min_by(whole, F.coalesce("text", F.lit(""))).alias("row"))
    return docs.join(others, same, "left_anti").unionByName(one_each.select("row.*"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, folder, "documents"))
