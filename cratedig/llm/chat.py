"""Conversations as token ids with a loss mask.

A turn is ``<turn>role<text>text</turn>``. The three control strings are single reserved ids, put between separately
encoded segments, so no text can produce them. For the same conversation as plain text, control strings that occur in a
role or text are escaped: backslashes before one, or before the end of a segment, are doubled, and the string itself gets
one more. An even number of backslashes thus stands before real markup.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.bpe import RANKS, Codec
from cratedig.llm.transducer import uncollected
from cratedig.llm.workers import shared, slices, tokenizer_file
from cratedig.session import ensure_importable

CONTROLS = ("<turn>", "<text>", "</turn>")
LEARNED = "assistant"
TURNS = "conv_id long, turn long, ids binary, loss binary, formatted string"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

_RUN = re.compile(r"(\\*)(<turn>|<text>|</turn>|\Z)")


def escape(text: str) -> str:
    if "<" not in text and not text.endswith("\\"):
        return text
    return _RUN.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    if "\\" not in text:
        return text
    return _RUN.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


class ChatCodec(Codec):
    """Assembles turns from ids and reads them back."""

    def __init__(self, ranks: bytes):
        super().__init__(ranks)
        self.first = self.vocabulary  # the reserved ids follow the vocabulary
        self.reserved = [(self.first + i).to_bytes(4, "little") for i in range(len(CONTROLS))]

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[list[bytes], list[bytes]]:
        """Ids and loss masks (a byte per id) of turns given as role and text."""
        begin, text_from, end = self.reserved
        ids, learned, ends = [], [], []
        at = 0
        segments = iter(self.encode_all([escape(part) for turn in turns for part in turn]))
        for (role, _), said, body in zip(turns, segments, segments):
            head = begin + said + text_from
            ids.append(head + body + end)
            if role == LEARNED:
                learned.append((at + len(head) // 4, at + (len(head) + len(body)) // 4))
            at += len(ids[-1]) // 4
            ends.append(at)
        change = np.zeros(at + 1, np.int8)  # 1 where a text to learn begins, -1 where it ends; sums of it are the mask
        for start, stop in learned:
            change[start] += 1
            change[stop] -= 1
        mask = np.cumsum(change[:-1], dtype=np.int8).tobytes()
        return ids, [mask[a:b] for a, b in zip([0, *ends], ends)]

    def read(self, ids: bytes, loss: bytes) -> tuple[str, str, str]:
        """Role, text and learned text of an assembled turn."""
        numbers = np.frombuffer(ids, "<u4")
        text_from = int(np.argmax(numbers == self.first + 1))
        role, text = ids[4 : 4 * text_from], ids[4 * text_from + 4 : -4]
        under = numbers[np.frombuffer(loss, np.int8) == 1].tobytes()
        return tuple(unescape(self.decode(x)) for x in (role, text, under))

    def formatted(self, ids: bytes) -> str:
        """An assembled turn as plain text."""
        numbers = np.frombuffer(ids, "<u4")
        text_from = int(np.argmax(numbers == self.first + 1))
        return "".join((CONTROLS[0], self.decode(ids[4 : 4 * text_from]), CONTROLS[1], self.decode(ids[4 * text_from + 4 : -4]), CONTROLS[2]))


def format_turns(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """One row per turn: conv_id, turn, token ids, loss mask and formatted text. A conversation is its turns in order.

    Turns are formatted where they are stored, so a conversation of any length is spread over tasks. Ids are little-endian
    unsigned 32-bit integers; the mask has a byte for each, 1 on the assistant's texts. A null role or text counts as
    empty. Repeated rows stay, and other columns are left out.
    """
    ensure_importable(conversations.sparkSession)
    codec = shared(conversations.sparkSession, ranks, ChatCodec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = codec()
        with uncollected():
            for batch in slices(batches):
                roles, texts = (batch.column(i).to_pylist() for i in (2, 3))
                ids, loss = chat.assemble([(r or "", t or "") for r, t in zip(roles, texts)])
                yield pa.record_batch(
                    [*batch.columns[:2], pa.array(ids, pa.binary()), pa.array(loss, pa.binary()), pa.array(map(chat.formatted, ids), pa.string())],
                    names=["conv_id", "turn", "ids", "loss", "formatted"],
                )

    kinds = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
    return conversations.select(*(F.col(c).cast(k) for c, k in kinds.items())).mapInArrow(run, TURNS)


def conversation_digests(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Per conversation, hashes of its turns and of its learned text, both read back from the formatted output.

    Turns go by their number, null first; those of one number go by their ids. Rows without conv_id form one conversation.
    A task reads its turns one after another and keeps only running hashes.
    """
    codec = shared(conversations.sparkSession, ranks, ChatCodec)
    formatted = format_turns(conversations, ranks).withColumn("formatted", F.char_length("formatted"))
    turns = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = codec()
        open_, n, chars, length, all_, learned = None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()

        def row() -> tuple:
            return (open_, n, all_.hexdigest(), chars, learned.hexdigest(), length)

        for batch in slices(batches):
            done = []
            for conv, _, ids, loss, chars_formatted in zip(*(c.to_pylist() for c in batch.columns)):
                if n and conv != open_:
                    done.append(row())
                    n, chars, length, all_, learned = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                role, text, under = chat.read(ids, loss)
                all_.update(f"{role}\n{text}\n".encode())
                learned.update(under.encode())
                open_, n, chars, length = conv, n + 1, chars + len(under), length + chars_formatted
            yield rows(done)
        if n:
            yield rows([row()])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array([r[i] for r in done], k) for i, k in enumerate(kinds)], names=names)

    return turns.mapInArrow(run, DIGESTS)


def stored_ranks(tokenizers: str | None = None) -> bytes:
    """The rank file that the chat format is built on."""
    return tokenizer_file(RANKS, tokenizers)


def conversation_table_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``conversation_digests`` of the stored conversations."""
    return conversation_digests(spark.read.parquet(f"{folder}/conversations.parquet"), stored_ranks(tokenizers))
