"""Token counts of whole texts, from a tokenizer compiled to a counting transducer."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC, Lowercase, Sequence

from cratedig.llm.transducer import Learned, Transducer, Vocabulary, blocks, symbols, uncollected
from cratedig.llm.workers import shared, slices, table, tokenizer_file
from cratedig.session import ensure_importable

WORD_BPE = "word_bpe_49k.json"
CHUNK = 1 << 20  # characters counted at a time

# Python takes these four separators for white space; the tokenizer takes them for symbols.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[^\\S\x1c-\x1f]+")


class TokenCounter:
    """Counts tokens of a lower-casing word tokenizer that drops white space.

    White space brings the tokenizer to its start state, so a text is the sum of its fields. A field of any length is run
    over in pieces whose state maps are joined, and only numbers of tokens are kept.
    """

    def __init__(self, data: bytes):
        spec = json.loads(data)
        vocabulary = Vocabulary.from_json(data)
        self.transducer = Transducer(vocabulary)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.normal = Sequence([NFC(), Lowercase()]).normalize_str
        self.specials = regex.compile("|".join(map(regex.escape, vocabulary.specials)))
        self.fields = Learned(self._learn)

    def _words(self, field: str) -> tuple[int, list[str]]:
        """The special tokens in a text without white space, whose strings count as one token each, and its words."""
        if field.isascii() and field.isalpha():
            return 0, [field.lower()]
        plain = self.specials.split(field)
        return len(plain) - 1, [w for x in plain if x for w in self.words(x.lower() if x.isascii() else self.normal(x))]

    def _learn(self, fields: list[str]) -> list[int]:
        found = [self._words(field) for field in fields]
        counts = self.transducer.count([ended(symbols(w)) for _, words in found for w in words])
        ends = np.cumsum([0, *(len(words) for _, words in found)])
        sums = np.r_[0, np.cumsum(counts)][ends]
        return [special + n for (special, _), n in zip(found, np.diff(sums).tolist())]

    def count_all(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Long texts are worked on in blocks."""
        short = [fields(text) if len(text) <= CHUNK else [] for text in texts]
        known = self.fields.of(short)
        out = [sum(map(known, parts)) for parts in short]
        for i, text in enumerate(texts):
            if len(text) > CHUNK:
                for block in blocks(text, _SPACE, CHUNK):
                    parts = fields(block)
                    out[i] += sum(map(self.fields.of([parts]), parts))
        return out


def ended(word: str) -> str:
    """A word's symbols, the last one as that of a word's end."""
    return word[:-1] + chr(ord(word[-1]) + 256)


def fields(text: str) -> list[str]:
    return [part for part in _SPACE.split(text) if part] if _SEPARATORS.search(text) else text.split()


def count_tokens(docs: DataFrame, tokenizer: bytes, limit: int) -> DataFrame:
    """Each document's UTF-8 bytes, its number of tokens, and whether that is over ``limit``.

    ``tokenizer`` is a tokenizer's JSON file. Begin and end tokens are not added. A null text counts as empty: 0 bytes,
    0 tokens. Repeated rows stay, an empty table gives an empty result, and other columns are left out.
    """
    ensure_importable(docs.sparkSession)
    counter = shared(docs.sparkSession, tokenizer, TokenCounter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter().count_all
        with uncollected():
            for batch in slices(batches):
                counts = count([text or "" for text in batch.column(2).to_pylist()])
                yield pa.record_batch([*batch.columns[:2], pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, marking those too long for a context of 2,048 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file(WORD_BPE, tokenizers), 2048)
