"""A linear-chain conditional random field that labels each word of a text with a language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gemtrail.llm.words import Words, join_hashes

BUCKETS = 1 << 17
AFFIX_BYTES = 4
GRAM_BYTES = 3
BLOCK_WORDS = 4096  # a longer chain is read in blocks of this length, side by side
BLOCK_MARGIN = 256  # words that a block reads before and after its own; those farther off have no influence to speak of
MAX_GRAMS = 24  # n-grams in one position of the chain; a word with more takes several


def cut_words(words: Words) -> Words:
    """``words`` with long ones cut into successive pieces, so that each of their n-grams is in exactly one.

    Scripts without spaces have whole sentences in a word.
    """
    size = words.end - words.start
    n = np.maximum(1, -(-(size - GRAM_BYTES + 1) // MAX_GRAMS))
    ends = np.concatenate([[0], np.cumsum(n)])
    word = np.repeat(np.arange(len(size)), n)
    start = words.start[word] + MAX_GRAMS * (np.arange(ends[-1]) - ends[word])
    end = np.minimum(start + MAX_GRAMS + GRAM_BYTES - 1, words.end[word])
    return Words(words.data, start, end, words.text[word], ends[words.bounds], words.byte_bounds)


def word_features(words: Words, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashed features of the words at ``at``, cut by ``cut_words``: the word itself, its affixes and its byte n-grams; BUCKETS means none."""
    start, end = words.start[at], words.end[at]
    size = end - start
    found = [hashes[at]]
    named = lambda kind, part: join_hashes(part, np.full(len(part), kind, np.uint64))
    for k in range(1, AFFIX_BYTES + 1):
        found.append(named(k, words.load(start, np.minimum(size, k))))
        found.append(named(10 + k, words.load(end - np.minimum(size, k), np.minimum(size, k))))
    out = [(x % np.uint64(BUCKETS)).astype(np.int32) for x in found]
    for i in range(int(size.max(initial=0)) - GRAM_BYTES + 1):
        there = size >= i + GRAM_BYTES
        gram = np.full(len(at), BUCKETS, np.int32)
        gram[there] = named(20, words.load(start[there] + i, GRAM_BYTES)) % np.uint64(BUCKETS)
        out.append(gram)
    return np.stack(out, axis=1)


@dataclass
class LanguageField:
    """Feature weights per label and a weight for each change of label between neighbours."""

    labels: list[str]
    weights: np.ndarray  # BUCKETS + 1 rows, the last one zero
    moves: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Each word's likelihood under each label, the best one being 1."""
        total = np.zeros((len(features), len(self.labels)), np.float32)
        for column in features.T:
            total += self.weights[column]
        return np.exp(total - total.max(axis=1, keepdims=True))

    def marginals(self, emitted: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each word's label probabilities given its text, by the forward-backward algorithm.

        Every word is labelled; in long texts, words more than BLOCK_MARGIN beyond a word's block do not bear on it.
        """
        size = np.diff(bounds)
        if size.max(initial=0) <= BLOCK_WORDS:
            return self._chains(emitted, bounds)
        blocks = np.maximum(1, -(-size // BLOCK_WORDS))
        text = np.repeat(np.arange(len(size)), blocks)
        own = bounds[text] + BLOCK_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        start = np.maximum(own - BLOCK_MARGIN, bounds[text])
        end = np.minimum(own + BLOCK_WORDS + BLOCK_MARGIN, bounds[text + 1])
        ends = np.concatenate([[0], np.cumsum(end - start)])
        word = np.arange(ends[-1]) + np.repeat(start - ends[:-1], end - start)
        first = np.repeat(own, end - start)
        inner = (word >= first) & (word < first + BLOCK_WORDS)
        found = np.empty_like(emitted)
        found[word[inner]] = self._chains(emitted[word], ends)[inner]
        return found

    def _chains(self, emitted: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Forward and backward over the chains between ``bounds``.

        All advance together, the longest first, so that one step is one matrix product.
        """
        size = np.diff(bounds)
        order = np.argsort(-size, kind="stable")
        first, size = bounds[:-1][order], size[order]
        longest = int(size.max(initial=0))
        active = np.searchsorted(-size, -np.arange(longest), "left")  # texts with a word at each step
        change = np.exp(self.moves)
        forward = np.empty_like(emitted)
        state = np.full((len(size), len(self.labels)), 1.0, np.float32)
        for step, n in enumerate(active):
            state = (state[:n] @ change if step else state[:n]) * emitted[first[:n] + step]
            state /= state.sum(axis=1, keepdims=True)
            forward[first[:n] + step] = state
        back = np.ones((len(size), len(self.labels)), np.float32)
        for step in range(longest - 1, 0, -1):
            at = first[: active[step]] + step
            new = (back[: len(at)] * emitted[at]) @ change.T
            back[: len(at)] = new / new.sum(axis=1, keepdims=True)
            forward[at - 1] *= back[: len(at)]
        return forward / forward.sum(axis=1, keepdims=True)


def train(
    features: np.ndarray, word: np.ndarray, label: np.ndarray, labels: list[str], window: int = 40, rounds: int = 25, seed: int = 0
) -> LanguageField:
    """Fit to a run of labelled words; ``word`` gives each word's row in ``features``.

    The run is cut into pieces of uneven length that are shuffled and joined to windows, so that
    labels change within them as they do in code-switched text. AdaGrad follows the likelihood's gradient.
    """
    pick, k = np.random.default_rng(seed), len(labels)
    cuts = np.unique(np.concatenate([[0, len(word)], pick.integers(0, len(word) + 1, len(word) // window)]))
    pieces = np.split(np.arange(len(word)), cuts[1:-1])
    order = np.concatenate([pieces[i] for i in pick.permutation(len(pieces))]) if len(word) else np.zeros(0, int)
    word, label = word[order], label[order]
    bounds = np.unique([*range(0, len(word), window), len(word)])
    inner = np.setdiff1d(np.arange(1, len(word)), bounds)
    seen = np.zeros((k, k))
    np.add.at(seen, (label[inner - 1], label[inner]), 1)
    # with fully labelled words the likelihood's best moves are close to the observed shares
    moves = np.log((seen + 1) / (seen + 1).sum(axis=1, keepdims=True)).astype(np.float32)
    field = LanguageField(labels, np.zeros((BUCKETS + 1, k), np.float32), moves)
    steps = np.full((BUCKETS + 1, k), 1e-6)
    move_steps = np.full((k, k), 1e-6)
    truth = np.eye(k, dtype=np.float32)[label]
    for _ in range(rounds):
        emitted = field.emissions(features)[word]
        found = field.marginals(emitted, bounds)
        by_word = np.stack([np.bincount(word, (truth - found)[:, i], len(features)) for i in range(k)], axis=1)
        slope = np.stack([sum(np.bincount(column, by_word[:, i], BUCKETS + 1) for column in features.T) for i in range(k)], axis=1)
        slope = slope / max(len(word), 1) - 1e-7 * field.weights
        steps += slope**2
        field.weights += (0.3 * slope / np.sqrt(steps)).astype(np.float32)
        field.weights[BUCKETS] = 0
        expected = found[inner - 1].T @ found[inner]
        change = (seen - expected) / max(len(word), 1)
        move_steps += change**2
        field.moves += (0.05 * change / np.sqrt(move_steps)).astype(np.float32)
    return field
