"""Byte-level BPE as a lazily determinised finite-state transducer.

A sequence of tokens is the BPE encoding of its bytes exactly when every two
neighbours are what BPE makes of their joined bytes. So the encoder need not
merge: it reads bytes once and follows, side by side, each way to cut the input
that this rule still allows. All that is left to decide is kept in the state: per way, the
tokens not yet emitted and the trie node of the unfinished one. A token is emitted as soon as
all ways agree on it, which takes at most the bytes of the longest token.
States and transitions are made when first needed and are kept for later texts.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import regex

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_CHARS = 1 << 19
MAX_TRANSITIONS = 500_000
WORD_CACHE_BYTES = 40 << 20  # with what Python adds to each word and its ids
WORD_COST = 200  # bytes that Python adds, about
LONG_WORD = 64  # characters; longer words hardly repeat and are not kept
LEARNED_WORDS = 20_000  # new words encoded at once
LANE_BYTES = 64  # longer pieces are encoded one by one

Way = tuple[tuple[int, ...], int]  # tokens not yet emitted, trie node of the unfinished token


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    pairs = (line.split() for line in data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge(piece: bytes, ranks: dict[bytes, int], below: int | None = None) -> list[int]:
    """BPE by definition: join the neighbours of lowest rank, leftmost first, until none can be joined.

    With ``below``, only tokens of lower rank are formed.
    """
    below = len(ranks) if below is None else below
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:], strict=False)]
        lowest = min(joined)
        if lowest >= below:
            break
        at = joined.index(lowest)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


def _packed(emitted: int, ways: list[Way]) -> bytes:
    """A state as a flat run of 32-bit integers, which takes a tenth of the tuples' memory."""
    flat = array("i", [emitted])
    for held, node in ways:
        flat.extend((node, len(held), *held))
    return flat.tobytes()


def _unpacked(state: bytes) -> tuple[int, list[Way]]:
    flat, ways, at = array("i", state), [], 1
    while at < len(flat):
        stop = at + 2 + flat[at + 1]
        ways.append((tuple(flat[at + 2 : stop]), flat[at]))
        at = stop
    return flat[0], ways


class Transducer:
    """Encodes pieces of text; ids come out as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: dict[int, int] = {}
        self.inner: set[int] = set()
        self.ends: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner.add(node)
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
            self.ends[node] = rank
        self.codes = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.fits: dict[int, bool] = {}
        self.edges: dict[int, tuple[list[bytes], list[bytes]] | None] = {}
        self._forget()

    def _forget(self) -> None:
        start = _packed(-1, [((), 0)])
        self.states: list[bytes] = [start]
        self.numbers = {start: 0}
        self.last: list[bytes] = [b""]
        self.moves: dict[int, int] = {}  # twice the next state, and one more if ids are emitted
        self.emitted: dict[int, bytes] = {}

    def _edges(self, token: int) -> tuple[list[bytes], list[bytes]] | None:
        """The parts that BPE forms at the token's first and last byte, smallest first; None if it never forms the token."""
        if token not in self.edges:
            left, right = [self.tokens[token]], [self.tokens[token]]
            whole = merge(left[0], self.ranks) == [token]
            for edge, side in ((left, 0), (right, -1)):
                while whole and len(edge[-1]) > 1:
                    made = self.ranks[edge[-1]]
                    below = merge(edge[-1], self.ranks, made)
                    edge.append(self.tokens[below[side]])
            self.edges[token] = (left[::-1], right[::-1]) if whole else None
        return self.edges[token]

    def _allowed(self, before: int, token: int) -> bool:
        """Whether BPE leaves the two tokens side by side; ``before`` is -1 at a piece's start."""
        edges = self._edges(token)
        if before < 0 or edges is None:
            return edges is not None
        pair = before << 32 | token
        if pair not in self.fits:
            self.fits[pair] = self._apart(self._edges(before)[1], edges[0])
        return self.fits[pair]

    def _apart(self, left: list[bytes], right: list[bytes]) -> bool:
        """Replay the merges on both sides of the seam: does none across it come first?"""
        ranks, never, i, j = self.ranks, len(self.ranks), 0, 0
        while True:
            across = ranks.get(left[i] + right[j], never)
            next_left = ranks[left[i + 1]] if i + 1 < len(left) else never
            next_right = ranks[right[j + 1]] if j + 1 < len(right) else never
            if across < next_left and across <= next_right and across < never:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _move(self, number: int, byte: int) -> int:
        """Determinise one transition."""
        emitted, ways = _unpacked(self.states[number])
        after: list[Way] = []
        done: tuple[int, ...] | None = None
        for held, node in ways:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                after.append((held, node))
            # only one way to end here is BPE's own, so the search stops at the first
            if done is None and node in self.ends and self._allowed(held[-1] if held else emitted, self.ends[node]):
                done = (*held, self.ends[node])
        if done is None:
            raise ValueError("the ranks lack single bytes")
        after.append((done, 0))
        out: tuple[int, ...] = ()
        if after[0][0]:
            shortest, agreed = min([held for held, _ in after], key=len), 0
            for token in shortest:
                if any([held[agreed] != token for held, _ in after]):
                    break
                agreed += 1
            if agreed:
                out = shortest[:agreed]
                emitted = out[-1]
                after = [(held[agreed:], node) for held, node in after]
            if len(shortest) > agreed:
                emitted = -2  # no way begins right after the last emitted token
        state = _packed(emitted, after)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.last.append(self._ids(after[-1][0]))
        if out:
            self.emitted[number << 8 | byte] = self._ids(out)
        move = self.moves[number << 8 | byte] = self.numbers[state] << 1 | bool(out)
        return move

    def _ids(self, tokens: tuple[int, ...]) -> bytes:
        if len(tokens) == 1:
            return self.codes[tokens[0]]
        return b"".join([self.codes[token] for token in tokens])

    def encode(self, piece: bytes) -> bytes:
        """Ids of one piece, byte by byte."""
        if piece in self.ranks:
            return self.codes[self.ranks[piece]]
        moves, out, state = self.moves, [], 0
        for byte in piece:
            key = state << 8 | byte
            move = moves.get(key) or self._move(state, byte)
            if move & 1:
                out.append(self.emitted[key])
            state = move >> 1
        out.append(self.last[state])
        return b"".join(out)

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece; those of usual length advance side by side, the longest first."""
        if len(self.moves) > MAX_TRANSITIONS:
            self._forget()
            self.fits.clear()
        ids = [self.codes[self.ranks[piece]] if piece in self.ranks else b"" for piece in pieces]
        size = np.array([0 if known else len(piece) for piece, known in zip(pieces, ids, strict=True)], np.int64)
        for i in np.flatnonzero(size > LANE_BYTES).tolist():
            ids[i], size[i] = self.encode(pieces[i]), 0
        order = np.argsort(-size, kind="stable")[: np.count_nonzero(size)]
        lanes, size = [pieces[i] for i in order.tolist()], size[order]
        data, first = np.frombuffer(b"".join(lanes), np.uint8).astype(np.int64), np.cumsum(size) - size
        state, lane, out = np.zeros(len(lanes), np.int64), [], []
        for step in range(int(size.max(initial=0))):
            active = int(np.searchsorted(-size, -step, "left"))
            keys = state[:active] << 8 | data[first[:active] + step]
            found = [self.moves.get(key) or self._move(key >> 8, key & 255) for key in keys.tolist()]
            move = np.array(found, np.int64)
            emits = np.flatnonzero(move & 1)
            lane.append(emits)
            out += map(self.emitted.__getitem__, keys[emits].tolist())
            state[:active] = move >> 1
        lane.append(np.arange(len(lanes)))
        out += map(self.last.__getitem__, state.tolist())
        by_lane = np.argsort(lane := np.concatenate(lane), kind="stable").tolist()
        stops = np.cumsum(np.bincount(lane, minlength=len(lanes))).tolist()
        start = 0
        for i, stop in zip(order.tolist(), stops, strict=True):
            ids[i] = b"".join([out[at] for at in by_lane[start:stop]])
            start = stop
        return ids


class Codec:
    """Encodes and decodes whole texts in memory bounded by a block of text and the ids.

    No match of the split pattern runs on over a space after a visible character, so the
    text between two such spaces is encoded once and then looked up.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.transducer = Transducer(ranks)
        self.tokens = self.transducer.tokens
        self.split = regex.compile(split)
        self.cut = regex.compile(r"(?<=\S) ")
        self.gap = regex.compile(r"\s ")
        self.words: dict[str, bytes] = {}  # ids of words that follow a space
        self.held_bytes = 0

    def _learn(self, words: list[str]) -> None:
        """Add the ids of ``words`` to those known."""
        pieces = [self.split.findall(" " + word) for word in words]
        ids = iter(self.transducer.encode_all([piece.encode() for own in pieces for piece in own]))
        for word, own in zip(words, pieces, strict=True):
            self.words[word] = found = b"".join(islice(ids, len(own)))
            self.held_bytes += WORD_COST + len(word) + len(found)

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; words new to the codec are encoded together, about a block of text at a time."""
        out: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            for block in self._blocks(text):
                held.append((i, self.cut.split(block) if self.gap.search(block) else block.split(" ")))
                size += len(block)
                if size > BLOCK_CHARS:
                    self._encode_held(held, out)
                    held, size = [], 0
        self._encode_held(held, out)
        return [b"".join(parts) for parts in out]

    def _encode_held(self, held: list[tuple[int, list[str]]], out: list[list[bytes]]) -> None:
        if self.held_bytes > WORD_CACHE_BYTES:
            self.words.clear()
            self.held_bytes = 0
        new = list({word for _, words in held for word in words[1:]}.difference(self.words))
        for start in range(0, len(new), LEARNED_WORDS):
            self._learn(new[start : start + LEARNED_WORDS])
        firsts = [self.split.findall(words[0]) for _, words in held]
        ids = iter(self.transducer.encode_all([piece.encode() for own in firsts for piece in own]))
        for (i, words), own in zip(held, firsts, strict=True):
            out[i] += islice(ids, len(own))
            out[i] += map(self.words.__getitem__, words[1:])
        for word in new:
            if len(word) > LONG_WORD:
                self.held_bytes -= WORD_COST + len(word) + len(self.words.pop(word))

    def _blocks(self, text: str) -> Iterator[str]:
        """Runs of about BLOCK_CHARS characters, cut before a space after a visible character."""
        start = 0
        while found := len(text) - start > BLOCK_CHARS and self.cut.search(text, start + BLOCK_CHARS):
            yield text[start : found.start()]
            start = found.start()
        yield text[start:]

    def decode(self, ids: bytes) -> str:
        stream = StreamDecoder(self.tokens)
        step = 4 * BLOCK_CHARS
        return "".join(stream.feed(ids[i : i + step]) for i in range(0, len(ids), step)) + stream.close()


class StreamDecoder:
    """Turns ids into text as they come; bytes of an unfinished character wait for the next ids."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.tokens = tokens
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes) -> str:
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())))

    def close(self) -> str:
        return self.machine.decode(b"", True)
