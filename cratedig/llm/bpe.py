"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.transducer import Encoder, Vocabulary, uncollected
from cratedig.llm.workers import shared, slices, stretches, table, tokenizer_file
from cratedig.session import ensure_importable

RANKS = "byte_bpe_50k.tiktoken"


class Utf8Stream:
    """Turns bytes that arrive in blocks into text. A character cut by the end of a block waits for its other bytes.

    The state is the bytes of the character begun. A byte says by itself whether it begins a character and how long that
    one is, so only the last three bytes of a block decide what has to wait. Bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self) -> None:
        self.begun = b""

    def feed(self, block: bytes) -> str:
        data = self.begun + block
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # begins a character of two to four bytes
                if back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4):
                    cut = len(data) - back
                break
            if byte < 0x80:
                break
        self.begun = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.begun = self.begun, b""
        return rest.decode("utf-8", "replace")


class Codec:
    """Encoder and decoder of one vocabulary."""

    BLOCK = 16_384  # ids decoded at a time

    def __init__(self, ranks: bytes):
        vocabulary = Vocabulary.from_ranks(ranks)
        self.encode_all = Encoder(vocabulary).encode_all
        self.vocabulary = max(vocabulary.ids.values()) + 1
        tokens = [b""] * self.vocabulary
        for token, i in vocabulary.ids.items():
            tokens[i] = token.encode("latin-1")
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: bytes) -> str:
        stream, out = Utf8Stream(), []
        numbers = np.frombuffer(ids, "<u4")
        for start in range(0, len(numbers), self.BLOCK):
            block = numbers[start : start + self.BLOCK]
            out.append(stream.feed(self.bytes[stretches(self.starts[block], self.sizes[block])].tobytes()))
        return "".join(out) + stream.close()


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Each row's ``doc_id``, its text's token ids (little-endian unsigned 32-bit integers) and the text decoded from them.

    ``ranks`` is a rank file's content. The ids are those of the plain byte-pair encoding of each match of the split
    pattern; strings that name special tokens are ordinary text. A null text counts as empty and has no ids. Repeated
    rows stay, an empty table gives an empty result, and other columns are left out.
    """
    ensure_importable(docs.sparkSession)
    codec = shared(docs.sparkSession, ranks, Codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = codec()
        with uncollected():
            for batch in slices(batches):
                ids = both.encode_all([text or "" for text in batch.column(1).to_pylist()])
                texts = [both.decode(i) for i in ids]
                yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoding_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count, with hashes of its ids and of the text decoded from them, to compare runs by."""
    coded = encode_and_decode(table(spark, folder, "documents"), tokenizer_file(RANKS, tokenizers))
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
