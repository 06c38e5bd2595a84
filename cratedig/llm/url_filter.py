"""URL filtering with all patterns run at once as one bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.workers import table
from cratedig.session import ensure_importable


class SiteRule(NamedTuple):
    """Holds for a host and its subdomains, where the URL's path begins with ``path``."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)
# Hosts to leave out where no site rule fits.
BLOCKED = ("*spam*", "*casino*", "*porn*", "*malware*", "*phishing*", "*adserver*")


class GlobAutomaton:
    """Shift-And over bytes for any number of glob patterns that must match a whole string.

    ``*`` stands for any run of bytes other than ``/``, ``**`` for any run, ``?`` for one byte other than ``/``; a
    backslash makes the next character literal. Each pattern takes a bit for its start and one for each byte it reads,
    packed one after another into 64-bit words. A star keeps the bit before it alive.
    """

    def __init__(self, patterns: Sequence[str]):
        reads: list[int] = []  # for each bit the byte it reads, -1 for a pattern's start, -2 for any but a slash
        near, far, starts, ends = [], [], [], []
        for pattern in patterns:
            starts.append(len(reads))
            reads.append(-1)
            raw, i = pattern.encode(), 0
            while i < len(raw):
                if raw[i : i + 2] == b"**":
                    far.append(len(reads) - 1)
                    i += 1
                elif raw[i] == ord("*"):
                    near.append(len(reads) - 1)
                elif raw[i] == ord("?"):
                    reads.append(-2)
                else:
                    i += raw[i] == ord("\\")
                    reads.append(raw[i])
                i += 1
            ends.append(len(reads) - 1)
        words = len(reads) // 64 + 1
        self.match = np.zeros((256, words), np.uint64)
        for bit, read in enumerate(reads):
            bytes_ = [] if read == -1 else [b for b in range(256) if b != ord("/")] if read == -2 else [read]
            self.match[bytes_, bit // 64] |= self._bit(bit)
        self.start, keep_near, keep_far = (self._mask(bits, words) for bits in (starts, near, far))
        self.keep = np.tile(keep_near | keep_far, (256, 1))
        self.keep[ord("/")] = keep_far
        self.ends = [(bit // 64, self._bit(bit)) for bit in ends]

    @staticmethod
    def _bit(bit: int) -> np.uint64:
        return np.uint64(1 << bit % 64)

    def _mask(self, bits: list[int], words: int) -> np.ndarray:
        mask = np.zeros(words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= self._bit(bit)
        return mask

    def first_match(self, strings: Sequence[bytes]) -> np.ndarray:
        """For each string, the number of the first pattern that matches it, or -1."""
        lengths = np.array([len(s) for s in strings], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(strings), np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(strings), 1))
        running = len(strings)  # the longest strings come first, so those still read are the first ones
        sorted_lengths = -lengths[order]
        for at in range(int(lengths.max(initial=0))):
            running = int(np.searchsorted(sorted_lengths, -at, "left"))
            now = state[:running]
            byte = data[begins[:running] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = moved & self.match[byte] | now & self.keep[byte]
        found = np.full(len(strings), -1, np.int64)
        for number, (word, bit) in reversed(list(enumerate(self.ends))):
            found[order[(state[:, word] & bit) != 0]] = number
        return found


def _literal(text: str) -> str:
    return "".join("\\" + c if c in "*?\\" else c for c in text)


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule] = SITE_RULES, blocked: Sequence[str] = BLOCKED) -> DataFrame:
    """Each page's host and path, the site rule that holds for it, if any, and the verdict ``allow`` or ``block``.

    The host is what stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; the path goes on
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest fitting rule holds. Where none
    does, the verdict is ``block`` if the host matches a glob in ``blocked``, else ``allow``. Repeated rows stay, and
    other columns are left out.
    """
    ensure_importable(pages.sparkSession)
    rules = sorted(rules, key=lambda r: -len(r.host + r.path))
    globs = [g for r in rules for g in (_literal(r.host + r.path) + "**", "*." + _literal(r.host + r.path) + "**")]
    globs += [g + end for g in blocked for end in ("", "/**")]
    outcomes = [(r.host + r.path, r.verdict) for r in rules for _ in range(2)] + [(None, "block")] * (2 * len(blocked))
    outcomes.append((None, "allow"))  # also what -1 finds

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(globs)
        for batch in batches:
            hosts, paths = (batch.column(i).to_pylist() for i in (1, 2))
            found = [outcomes[i] for i in automaton.first_match([(h + p).encode() for h, p in zip(hosts, paths)])]
            verdicts = [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)]
            yield pa.record_batch([*batch.columns, *verdicts], names=["page_id", "host", "path", "rule", "verdict"])

    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    urls = pages.select(F.col("page_id").cast("long"), host.alias("host"), part(2).alias("path"))
    return urls.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every stored page's URL."""
    return judge_urls(table(spark, folder, "pages"))
