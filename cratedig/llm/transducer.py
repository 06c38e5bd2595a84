"""Byte-pair encoding as a lazily determinised finite-state transducer.

A token sequence is the byte-pair encoding of its text exactly when every two
neighbours are, so the last token of each prefix follows from the last tokens of
shorter prefixes. A state therefore holds the last token already emitted and the
few symbols read since. Reading a symbol emits every token that all possible
continuations agree on, after a lookahead bounded by the vocabulary. Transitions
are worked out on first use and kept in a table of bounded size.

Texts are cut before each space that a non-space follows. The split patterns
below never match across such a place, so the parts can be encoded separately
and frequent parts looked up.
"""

from __future__ import annotations

import base64
import bisect
import contextlib
import gc
import itertools
import json
import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import regex

from cratedig.llm.workers import stretches

BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_END = "</w>"

MAX_STATES = 1_200_000  # states and pair checks kept before the tables start anew
MAX_PARTS = 300_000  # encoded text parts kept
MAX_PART_CHARS = 48  # longer parts are not kept
TOKEN, PREFIX = 1, 2  # what a string can be
PIECE = 1024  # symbols of a long word that are run over in a row
SEGMENT = 256 * PIECE  # symbols of a long word that are run over before the tables may start anew
BLOCK = 1 << 20  # characters of a text encoded at a time

_CUT = re.compile(r"(?= \S)")
_SPACES = re.compile(r" \s")


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte, as letter -> byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as strings over an alphabet of 512 symbols: each byte, and each byte ending a word."""

    def __init__(self, ids: dict[str, int], rank: Callable[[str, str], int | None], whole: bool, specials: dict[str, int]):
        self.ids = ids
        self.rank = rank  # of merging two neighbours; None if they don't merge
        self.whole = whole  # a text part that is itself a token is never split
        self.specials = specials  # strings that stand for one id wherever they occur

    @classmethod
    def from_ranks(cls, data: bytes) -> Vocabulary:
        """From a rank file: base64 token and rank per line."""
        ids = {base64.b64decode(t).decode("latin-1"): int(r) for t, r in (line.split() for line in data.splitlines() if line)}
        return cls(ids, lambda a, b: ids.get(a + b), True, {})

    @classmethod
    def from_json(cls, data: bytes) -> Vocabulary:
        """From a tokenizer's JSON file with a BPE model over byte letters."""
        spec = json.loads(data)
        letters = byte_letters()

        def symbols(token: str) -> str:
            ends = token.endswith(WORD_END) and spec["model"]["end_of_word_suffix"] == WORD_END
            out = "".join(chr(letters[c]) for c in (token[: -len(WORD_END)] if ends else token))
            return out[:-1] + chr(ord(out[-1]) + 256) if ends else out

        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {symbols(t): i for t, i in spec["model"]["vocab"].items() if t not in specials}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        ranks = {(symbols(a), symbols(b)): i for i, (a, b) in enumerate(pairs)}
        return cls(ids, lambda a, b: ranks.get((a, b)), False, specials)


class Transducer:
    """Turns symbol strings, each one word, into tokens.

    States and outputs are numbers, and transitions lie in a hash table of numpy arrays, so many words take each step
    together. Only transitions never met before are worked out one by one.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.kinds = dict.fromkeys(vocabulary.ids, TOKEN)
        for token in vocabulary.ids:
            for i in range(1, len(token)):
                self.kinds[token[:i]] = self.kinds.get(token[:i], 0) | PREFIX
        # token -> ranks of its merges with any right neighbour, and with those of each first symbol, ascending
        self.merges: dict[tuple[str, str], list[int]] = {}
        for token in vocabulary.ids:
            for i in range(1, len(token)):
                if token[:i] in vocabulary.ids and (rank := vocabulary.rank(token[:i], token[i:])) is not None:
                    self.merges.setdefault((token[:i], ""), []).append(rank)
                    self.merges.setdefault((token[:i], token[i]), []).append(rank)
        for ranks in self.merges.values():
            ranks.sort()
        self.models: dict[tuple[str, str], str] = {}
        self.by_edge: dict[tuple, str] = {}
        self.left_edges: dict[str, list[tuple[str, float]]] = {}
        self.right_edges: dict[str, list[tuple[str, float]]] = {}
        self._restart()

    def _restart(self, state: int | None = None) -> int:
        """Empties the tables, but for the first state and ``state``, whose new number is returned."""
        kept = state and (self.last[state], self.read[state], self.open[state])
        # last[i] is the last token of the encoding of read[:i]; open holds the places in read where a token that isn't
        # complete yet may have begun
        self.states = {("", ""): 0}
        self.last: list[tuple[str | None, ...]] = [("",)]
        self.read, self.open = [""], [(0,)]
        self.pairs: dict[tuple[str, str], bool] = {}
        self.outputs: dict[tuple[str, ...], int] = {(): 0}
        self.tokens, self.starts = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)  # of output i: starts[i] to starts[i + 1]
        self.ends = np.full(1 << 16, -1, np.int32)  # output at a word's end, by state
        self._table(1 << 18)
        if not kept:
            return 0
        self.states[kept[0][0], kept[1]] = 1
        for column, value in zip((self.last, self.read, self.open), kept):
            column.append(value)
        return 1

    def _table(self, size: int) -> None:
        self.size, self.filled = size, 0
        self.keys, self.after, self.out = np.full(size, -1, np.int64), np.zeros(size, np.int32), np.zeros(size, np.int32)

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(65 - self.size.bit_length())).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free place where it belongs."""
        slot = self._hash(keys)
        found = self.keys[slot]
        wrong = np.flatnonzero((found != keys) & (found != -1))
        while wrong.size:
            slot[wrong] = slot[wrong] + 1 & self.size - 1
            found = self.keys[slot[wrong]]
            wrong = wrong[(found != keys[wrong]) & (found != -1)]
        return slot

    def _insert(self, keys: np.ndarray, after: np.ndarray, out: np.ndarray) -> None:
        if 2 * (self.filled + keys.size) > self.size:
            used = self.keys != -1
            old = self.keys[used], self.after[used], self.out[used]
            self._table(2 * self.size)
            self._insert(*old)
        slot, left = self._hash(keys), np.arange(keys.size)
        while left.size:
            free = left[self.keys[slot[left]] == -1]
            self.keys[slot[free]] = keys[free]
            done = self.keys[slot[left]] == keys[left]
            placed = left[done]
            self.after[slot[placed]], self.out[slot[placed]] = after[placed], out[placed]
            left = left[~done]
            slot[left] = slot[left] + 1 & self.size - 1
        self.filled += keys.size

    def merged(self, symbols: str, least: int = 1) -> list[str]:
        """Byte-pair encoding by its definition, until ``least`` parts are left; used on single tokens only."""
        parts, rank = list(symbols), self.vocabulary.rank
        ranks = [rank(a, b) for a, b in zip(parts, parts[1:])]
        while len(parts) > least and (best := [r for r in ranks if r is not None]):
            i = ranks.index(min(best))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = rank(parts[i], parts[i + 1])
        return parts

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts at a token's left (0) or right (1) edge while it is merged, each with the rank that ends it."""
        edge, limit = [(token, math.inf)], math.inf
        while len(token) > 1:
            pair = self.merged(token, 2)
            limit, token = self.vocabulary.rank(*pair), pair[side]
            edge.append((token, limit))
        return edge

    def _neighbours(self, left: str, right: str) -> bool:
        """Whether two tokens can follow each other: no merge across their border comes before those within them."""
        known = self.pairs.get((left, right))
        if known is None:
            ends = self.right_edges.get(left) or self.right_edges.setdefault(left, self._edge(left, 1))
            begins = self.left_edges.get(right) or self.left_edges.setdefault(right, self._edge(right, 0))
            rank = self.vocabulary.rank
            across = ((rank(a, b), x, y) for a, x in ends for b, y in begins)
            known = self.pairs[left, right] = not left or not any(r is not None and r < x and r <= y for r, x, y in across)
        return known

    def _model(self, token: str, first: str) -> str:
        """One token for all that restrict their right neighbour alike, which keeps the states few.

        A neighbour is affected only by the merges that parts at the token's right edge could make before they merge
        within the token. If the neighbour's ``first`` symbol is known, other neighbours don't matter.
        """
        edge = []
        if token:
            for part, limit in self._edge(token, 1):
                if possible := bisect.bisect_left(self.merges.get((part, first), ()), limit):
                    edge.append((part, possible))
        model = self.models[token, first] = self.by_edge.setdefault((first, *edge), token)
        return model

    def _output(self, tokens: tuple[str, ...]) -> int:
        number = self.outputs.get(tokens)
        if number is None:
            number = self.outputs[tokens] = len(self.outputs)
            start = self.starts[number]
            end = start + len(tokens)
            if number + 2 > self.starts.size:
                self.starts = np.resize(self.starts, 2 * self.starts.size)
            while end > self.tokens.size:
                self.tokens = np.resize(self.tokens, 2 * self.tokens.size)
            self.tokens[start:end] = [self.vocabulary.ids[t] for t in tokens]
            self.starts[number + 1] = end
        return number

    def _step(self, state: int, symbol: str) -> tuple[int, int]:
        """The state after a symbol, and the output of tokens that are certain by then."""
        read, last, kinds = self.read[state] + symbol, self.last[state], self.kinds
        found, places = None, []
        for i in self.open[state]:
            token = read[i:]
            if kind := kinds.get(token):
                if found is None and kind & TOKEN and self._neighbours(last[i], token):
                    found = token
                if kind & PREFIX:
                    places.append(i)
        last = (*last, found)
        if found is not None:
            places.append(len(read))
        # the place that the encodings up to all open places share: go back from the further one until they meet
        done = places[0]
        for place in places:
            while place != done:
                if place > done:
                    place -= len(last[place])
                else:
                    done -= len(last[done])
        left, rest = last[done], read[done:]
        model = self.models.get((left, rest[:1]))
        key = (self._model(left, rest[:1]) if model is None else model, rest)
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = len(self.states)
            self.last.append((key[0], *last[done + 1 :]))
            self.read.append(key[1])
            self.open.append(tuple(i - done for i in places))
        return after, self._output(self._back(last, done))

    @staticmethod
    def _back(last: tuple[str | None, ...], at: int) -> tuple[str, ...]:
        tokens = []
        while at:
            tokens.append(last[at])
            at -= len(last[at])
        return tuple(tokens[::-1])

    def _move(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = states << 9 | symbols
        slot = self._slots(keys)
        new = self.keys[slot] != keys
        if new.any():
            missing = np.unique(keys[new])
            steps = np.array([self._step(key >> 9, chr(key & 511)) for key in missing.tolist()])
            self._insert(missing, steps[:, 0], steps[:, 1])
            slot = self._slots(keys)
        return self.after[slot], self.out[slot]

    def _end(self, states: np.ndarray) -> np.ndarray:
        if self.ends.size < len(self.states):
            self.ends = np.r_[self.ends, np.full(len(self.states), -1, np.int32)]
        for state in np.unique(states[self.ends[states] < 0]).tolist():
            self.ends[state] = self._output(self._back(self.last[state], len(self.read[state])))
        return self.ends[states]

    def _walk(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, states: np.ndarray, heard=None) -> np.ndarray:
        """Takes each piece of ``symbols`` from its state to the state after it. ``heard`` gets the outputs of each step."""
        order = np.argsort(-lengths, kind="stable")
        starts, states, falling = starts[order], states[order], -lengths[order]
        for at, active in enumerate(np.searchsorted(falling, -np.arange(-falling[0])).tolist() if falling.size else ()):
            states[:active], out = self._move(states[:active], symbols[starts[:active] + at])
            if heard:
                heard(order[:active], out)
        result = np.empty_like(states)
        result[order] = states
        return result

    def _entries(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, number: np.ndarray, entry: int) -> np.ndarray:
        """The state in which each piece of a long word is entered.

        Each piece gets a map from entry states to exit states. All start with the first state; what a piece's exits ask
        of the next one is added until nothing new comes up, after one or two rounds as a rule. The maps are then joined.
        """
        maps: list[dict[int, int]] = [{} for _ in starts]
        asked = {(piece, entry if number[piece] == 0 else 0) for piece in range(len(maps))}
        while asked:
            piece, state = np.array(list(asked), np.int64).T
            exits = self._walk(symbols, starts[piece], lengths[piece], state)
            for at, begin, left in zip(piece.tolist(), state.tolist(), exits.tolist()):
                maps[at][begin] = left
            following = ((at + 1, left) for at, left in zip(piece.tolist(), exits.tolist()))
            asked = {(at, s) for at, s in following if at < len(maps) and number[at] and s not in maps[at]}
        entries, state = [], entry
        for at, first in enumerate((number == 0).tolist()):
            entries.append(entry if first else state)
            state = maps[at][entries[-1]]
        return np.array(entries, np.int64)

    def _run(self, words: list[str], heard, entry: int = 0, ends: bool = True) -> tuple[np.ndarray, int]:
        """Runs over all words, which begin in the state ``entry`` and go on after these symbols if not ``ends``.

        ``heard`` gets numbers of pieces and their outputs. Returns the word of each piece and the last state.
        """
        if len(self.states) + len(self.pairs) > MAX_STATES:
            entry = self._restart(entry)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
        pieces = np.maximum(-(-sizes // PIECE), 1)
        word = np.repeat(np.arange(sizes.size), pieces)
        number = np.arange(word.size) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = (np.cumsum(sizes) - sizes)[word] + number * PIECE
        lengths = np.minimum(sizes[word] - number * PIECE, PIECE)
        states = np.full(word.size, entry, np.int64)
        long = np.flatnonzero(pieces[word] > 1)
        if long.size:
            states[long] = self._entries(symbols, starts[long], lengths[long], number[long], entry)
        states = self._walk(symbols, starts, lengths, states, heard)
        if ends:
            last = np.flatnonzero(number == pieces[word] - 1)
            heard(last, self._end(states[last]))
        return word, int(states[-1]) if states.size else entry

    def _segments(self, word: str) -> Iterator[np.ndarray]:
        """The outputs of a very long word, segment by segment. Between two, the tables may start anew."""
        state = 0
        for start in range(0, len(word), SEGMENT):
            heard: list[tuple[np.ndarray, np.ndarray]] = []
            _, state = self._run([word[start : start + SEGMENT]], lambda *said: heard.append(said), state, start + SEGMENT >= len(word))
            piece, out = map(np.concatenate, zip(*heard))
            yield out[np.argsort(piece, kind="stable")]

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word, from the sizes of the outputs alone."""
        short = [w if len(w) <= SEGMENT else "" for w in words]
        total = np.zeros(sum(max(-(-len(w) // PIECE), 1) for w in short), np.int64)

        def heard(piece: np.ndarray, out: np.ndarray) -> None:
            total[piece] += self.starts[out + 1] - self.starts[out]

        counts = np.bincount(self._run(short, heard)[0], total, len(words)).astype(np.int64)
        for i, word in enumerate(words):
            if len(word) > SEGMENT:
                counts[i] = sum(int((self.starts[out + 1] - self.starts[out]).sum()) for out in self._segments(word))
        return counts

    def _said(self, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of outputs in a row, and how many each has."""
        sizes = self.starts[out + 1] - self.starts[out]
        return self.tokens[stretches(self.starts[out], sizes)], sizes

    def run(self, words: list[str]) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit integers."""
        pieces, outs = [], []

        def heard(piece: np.ndarray, out: np.ndarray) -> None:
            said = out > 0
            pieces.append(piece[said])
            outs.append(out[said])

        word, _ = self._run([w if len(w) <= SEGMENT else "" for w in words], heard)
        piece, out = np.concatenate(pieces), np.concatenate(outs)
        order = np.argsort(piece, kind="stable")
        tokens, sizes = self._said(out[order])
        data = tokens.astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(word[piece[order]], sizes, len(words)).astype(np.int64))
        ids = [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        for i, w in enumerate(words):
            if len(w) > SEGMENT:
                ids[i] = b"".join(self._said(out)[0].astype("<u4").tobytes() for out in self._segments(w))
        return ids


class Parts(dict):
    """Results by text part, worked out by ``compute`` when first asked for. Holds two generations of bounded size, so
    that frequent parts stay while rare ones go."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, part: str) -> object:
        result = self.older.get(part)
        if result is None:
            result = self.compute(part)
        if len(part) <= MAX_PART_CHARS:
            if len(self) >= MAX_PARTS:
                self.older = dict(self)
                self.clear()
            self[part] = result
        return result


class Learned:
    """Results by text part; all parts that some texts bring anew are worked out together. Two generations, as in Parts."""

    def __init__(self, learn: Callable[[list[str]], list]):
        self.learn, self.known, self.older, self.long = learn, {}, {}, []

    def of(self, texts: list[list[str]]) -> Callable[[str], object]:
        """A lookup that has every part of ``texts``, each given as its parts. It holds until the next call."""
        for part in self.long:
            del self.known[part]
        if len(self.known) > MAX_PARTS:
            self.known, self.older = {}, self.known
        known, older, new = self.known, self.older, set()
        for parts in texts:
            new.update(itertools.filterfalse(known.__contains__, parts))
        unseen = []
        for part in new:
            if part in older:
                known[part] = older[part]
            else:
                unseen.append(part)
        known.update(zip(unseen, self.learn(unseen)))
        self.long = [part for part in unseen if len(part) > MAX_PART_CHARS]
        return known.__getitem__


def blocks(text: str, cut: re.Pattern = _CUT, size: int = BLOCK) -> list[str]:
    """A long text in blocks of at least ``size`` characters, cut where ``cut`` next matches."""
    out, start = [], 0
    while len(text) - start > size and (found := cut.search(text, start + size)):
        out.append(text[start : found.start()])
        start = found.start()
    return [*out, text[start:]] if out else [text]


def symbols(word: str) -> str:
    """A word's bytes as characters."""
    return word if word.isascii() else word.encode().decode("latin-1")


class Encoder:
    """Text -> its token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.specials = vocabulary.specials
        self.words = regex.compile(BYTE_SPLIT).findall
        self.transducer = Transducer(vocabulary)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.after_space = Learned(lambda parts: self._ids([self._after_space(part) for part in parts]))

    def _after_space(self, part: str) -> list[str]:
        """The matches of the split pattern in a space and ``part``; the common shapes need no pattern."""
        if part.isalpha():
            return [" " + part]
        word = part.rstrip(".,;:!?")
        return [" " + word, part[len(word) :]] if word.isalpha() else self.words(" " + part)

    def _ids(self, words: list[list[str]]) -> list[bytes]:
        ids = iter(self.transducer.run([symbols(w) for found in words for w in found]))
        return [next(ids) if len(found) == 1 else b"".join(itertools.islice(ids, len(found))) for found in words]

    def _plain(self, texts: list[str]) -> list[bytes]:
        firsts, rests = [], []
        for text in texts:
            if _SPACES.search(text):
                first, *rest = _CUT.split(text)
                if first[:1] == " " and first[1:2].strip():
                    first, rest = "", [first, *rest]
                rest = [part[1:] for part in rest]
            else:
                first, *rest = text.split(" ")
            firsts.append(first)
            rests.append(rest)
        known = self.after_space.of(rests)
        return [first + b"".join(map(known, rest)) for first, rest in zip(self._ids(list(map(self.words, firsts))), rests)]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Long texts are worked on in blocks."""
        short = [i for i, t in enumerate(texts) if len(t) <= BLOCK and not any(s in t for s in self.specials)]
        out: list[bytes | None] = [None] * len(texts)
        for i, ids in zip(short, self._plain([texts[i] for i in short])):
            out[i] = ids
        for i, ids in enumerate(out):
            if ids is None:
                parts = self.special.split(texts[i]) if self.special else [texts[i]]
                out[i] = b"".join(
                    self.specials[x].to_bytes(4, "little") if j % 2 else b"".join(self._plain([block])[0] for block in blocks(x, size=BLOCK))
                    for j, x in enumerate(parts)
                )
        return out

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


@contextlib.contextmanager
def uncollected():
    """No passes of the cyclic garbage collector: they would walk the tables' many small objects again and again."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()
