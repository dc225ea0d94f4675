"""Online logistic mixing of bit predictors, for running text and for the spelling of tokens.

In running text, each token is a path of bits down a tree in which frequent tokens lie high,
and each bit is predicted from the tokens before. In the spelling of a token, each bit is
predicted from where in the token it is, and from the one to four bytes before it. A context's
hashed slot counts the zeros and ones seen there. The predictions are added up in the logistic
domain with weights that a gate selects; for spelling, a last table adapts the result to what
happened at similar results before. A learner predicts each block of tokens before it learns
from it."""

from __future__ import annotations

import heapq

import numpy as np

CONTEXTS, SLOTS_LOG2, LEVELS = 5, 18, 33
GATES = 8 * 8
RATE = 0.3

#: Tokens that are predicted together.
BLOCK = 1024


def _scrambled(keys: np.ndarray) -> np.ndarray:
    """64-bit keys with their upper bits hashed."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _inputs(zeros: np.ndarray, ones: np.ndarray, added: float) -> np.ndarray:
    """What slots with these counts say of the next bit, in the logistic domain."""
    return np.log((ones + np.float32(added)) / (zeros + np.float32(added)))


#: The bits of every byte, and a hash of those before each.
_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.int8)
_NODES = (_scrambled((np.uint64(256) >> np.arange(8, 0, -1, dtype=np.uint64)) | (np.arange(256, dtype=np.uint64)[:, None]
                                                                                 >> np.arange(8, 0, -1, dtype=np.uint64)))
          >> np.uint64(64 - SLOTS_LOG2)).astype(np.int32)


class Mixer:
    """Counts by context slot, weights by gate, and counts of the adapting table."""

    def __init__(self):
        self.seen = np.zeros((CONTEXTS << SLOTS_LOG2, 2), np.float32)
        self.weights = np.full((GATES, CONTEXTS), 0.3, np.float32)
        self.adapted = np.zeros((2, 8 * LEVELS), np.float32)

    def _look(self, tokens: list[bytes]):
        """The bits of the tokens with their slots and gates. Each token ends with a space."""
        data = np.frombuffer(b" ".join(tokens) + b" ", np.uint8)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
        owner = np.repeat(np.arange(len(tokens)), lengths)
        place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        context, past = np.minimum(place, 15).astype(np.uint64), np.zeros(len(data), np.uint64)
        keys = [context * np.uint64(0x9E3779B97F4A7C15)]
        for back in range(1, CONTEXTS):
            byte = np.zeros(len(data), np.uint64)
            byte[back:] = data[:-back]
            past = past * np.uint64(257) + np.where(place >= back, byte + np.uint64(1), np.uint64(0))
            keys.append((past + np.uint64(back << 40)) * np.uint64(0x9E3779B97F4A7C15))
        slots = np.empty((CONTEXTS, len(data), 8), np.int32)
        nodes = _NODES[data]
        for i, key in enumerate(keys):
            # The exclusive or of two hashes, of the context and of the byte's bits so far.
            own = (_scrambled(key) >> np.uint64(64 - SLOTS_LOG2)).astype(np.int32) | np.int32(i << SLOTS_LOG2)
            np.bitwise_xor(own[:, None], nodes, out=slots[i])
        bits = _BITS[data]
        gates = np.minimum(place, 7)[:, None] * 8 + np.arange(8)
        return owner, bits.ravel(), slots.reshape(CONTEXTS, -1), gates.ravel()

    def _predict(self, slots: np.ndarray, gates: np.ndarray):
        found = self.seen.view(np.complex64)[:, 0].take(slots)  # zeros and ones in one read
        inputs = _inputs(found.real, found.imag, 0.05)
        mixed = np.clip(sum(own * weights.take(gates) for own, weights in zip(inputs, self.weights.T)), -12, 12)
        p = 1 / (1 + np.exp(-mixed))
        level = (gates % 8) * LEVELS + np.rint((np.clip(mixed, -8, 8) + 8) * 2).astype(np.int64)
        zeros, ones = self.adapted[0][level], self.adapted[1][level]
        return inputs, p, level, (p + (ones + 8 * p) / (zeros + ones + 8)) / 2

    def learn(self, tokens: list[bytes]) -> None:
        """Predict blocks of tokens and learn from each afterwards."""
        for at in range(0, len(tokens), BLOCK):
            _, bits, slots, gates = self._look(tokens[at:at + BLOCK])
            inputs, p, level, _ = self._predict(slots, gates)
            error, n = bits - p, np.maximum(np.bincount(gates, minlength=GATES), 1)
            for i in range(CONTEXTS):
                self.weights[:, i] += RATE * np.bincount(gates, error * inputs[i], GATES) / n
            for bit in (0, 1):
                self.adapted[bit] += np.bincount(level[bits == bit], minlength=8 * LEVELS)
            np.add.at(self.seen.reshape(-1), (2 * slots + bits).reshape(-1), np.float32(1))

    def log10(self, tokens: list[bytes]) -> np.ndarray:
        """Each token's log10 probability of being spelled so."""
        out = []
        for at in range(0, len(tokens), BLOCK):
            owner, bits, slots, gates = self._look(tokens[at:at + BLOCK])
            p = self._predict(slots, gates)[3]
            logs = np.log10(np.where(bits == 1, p, 1 - p)).reshape(-1, 8).sum(axis=1)
            out.append(np.bincount(owner, logs))
        return np.concatenate(out) if out else np.zeros(0)

    def parts(self) -> np.ndarray:
        """All that was learned, in a form that adds up over learners."""
        return np.concatenate([self.seen.ravel(), self.adapted.ravel(), self.weights.ravel().astype(np.float32), [1]]).astype(np.float32)

    @classmethod
    def of(cls, total: np.ndarray) -> "Mixer":
        """The mixer of added-up parts: counts are summed, weights averaged."""
        new, at = cls(), 0
        for name in ("seen", "adapted", "weights"):
            old = getattr(new, name)
            setattr(new, name, total[at:at + old.size].reshape(old.shape) / (max(1, total[-1]) if name == "weights" else 1))
            at += old.size
        return new


class TokenTree:
    """A Huffman tree: ``nodes`` and ``bits`` hold the path of token i from ``starts[i]`` on."""

    def __init__(self, counts: list[int]):
        parent, bit = np.zeros(2 * len(counts) - 1, np.int64), np.zeros(2 * len(counts) - 1, np.int8)
        heap = [(n, i) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        for node in range(len(counts), len(parent)):
            (n, zero), (m, one) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[zero, one]], bit[one] = node, 1
            heapq.heappush(heap, (n + m, node))
        token = at = np.arange(len(counts))
        steps = []
        while (below := at < len(parent) - 1).any():
            token, at = token[below], at[below]
            steps.append((token, parent[at], bit[at]))
            at = parent[at]
        token, nodes, bits = map(np.concatenate, zip(*steps)) if steps else [np.zeros(0, np.int64)] * 3
        order = np.argsort(token, kind="stable")
        self.nodes, self.bits = nodes[order].astype(np.uint64), bits[order]
        self.lengths = np.bincount(token, minlength=len(counts))
        self.starts = np.cumsum(self.lengths) - self.lengths


class TextMixer(Mixer):
    """Learns to predict each token of running text from up to three tokens before it.

    A slot is found by the exclusive or of a hash of the tokens before and one of the tree's node,
    each of ``SLOTS_LOG2`` bits. What the mixed prediction lacks in places where it was wrong
    before, a last small table of results by gate and prediction adds."""

    CONTEXTS, SLOTS_LOG2, GATES, LEVELS, RATE, BLOCK = 5, 20, 64, 25, 0.02, 512

    #: A slot's counts are halved beyond this, which keeps them exact and favours what came last.
    MOST = 1 << 16

    def __init__(self):
        self.seen = np.zeros((self.CONTEXTS << self.SLOTS_LOG2, 2), np.float32)
        self.weights = np.full((self.GATES, self.CONTEXTS), 0.3, np.float32)
        self.adapted = np.zeros((2, self.GATES * self.LEVELS), np.float32)

    @classmethod
    def _slot_bits(cls, keys: np.ndarray) -> np.ndarray:
        return (_scrambled(keys) >> np.uint64(64 - cls.SLOTS_LOG2)).astype(np.int32)

    @classmethod
    def blocks(cls, tree: TokenTree, tokens: np.ndarray, place: np.ndarray):
        """Blocks of tokens: first token, the number of bits of each, the bits, and their slots by
        context. ``place`` is each token's place in its text."""
        before = []
        for back in (1, 2, 3):
            other = np.zeros(len(tokens), np.uint64)
            other[back:] = tokens[:-back] + 1
            before.append(np.where(place >= back, other, np.uint64(0)) + np.uint64(1))
        one, two, three = before
        step = np.uint64(0x9E3779B97F4A7C15)
        keys = np.stack([cls._slot_bits(key) | np.int32(i << cls.SLOTS_LOG2) for i, key in enumerate(
            [np.zeros(len(tokens), np.uint64), one * step, (one * step + two) * step, ((one * step + two) * step + three) * step,
             (two * step + np.uint64(7)) * step])])
        nodes = cls._slot_bits(tree.nodes + np.uint64(1))
        lengths, starts = tree.lengths[tokens], tree.starts[tokens]
        for at in range(0, len(tokens), cls.BLOCK):
            own = slice(at, at + cls.BLOCK)
            n = lengths[own]
            ends = np.cumsum(n)
            path = np.arange(ends[-1]) + np.repeat(starts[own] - (ends - n), n)
            yield at, n, tree.bits[path], np.repeat(keys[:, own], n, axis=1) ^ nodes[path]

    @staticmethod
    def familiar(n: np.ndarray) -> np.ndarray:
        """Four levels of how often a slot was seen."""
        return (n > 0).view(np.int8) + (n > 3) + (n > 30)

    @classmethod
    def mix(cls, inputs: np.ndarray, levels: np.ndarray, weights: np.ndarray):
        """Gates, places in the last table, and probabilities of a one before it. The gate tells
        how often the contexts of one, two and three tokens were seen."""
        gates = (levels[0] * 16 + levels[1] * 4 + levels[2]).astype(np.int64)
        mixed = inputs[0] * weights[:, 0].take(gates)
        for i in range(1, cls.CONTEXTS):
            mixed += inputs[i] * weights[:, i].take(gates)
        mixed = mixed.clip(-12, 12)
        return gates, gates * cls.LEVELS + np.rint(mixed + 12).astype(np.int64), 1 / (1 + np.exp(-mixed))

    def learn_text(self, tree: TokenTree, tokens: np.ndarray, place: np.ndarray) -> None:
        """Predict blocks of tokens and learn from each afterwards."""
        both, counts = self.seen.view(np.complex64)[:, 0], self.seen.reshape(-1)  # zeros and ones in one read
        for _, _, bits, slots in self.blocks(tree, tokens, place):
            found = both.take(slots)
            inputs = _inputs(found.real, found.imag, 0.1)
            gates, results, p = self.mix(inputs, self.familiar(found.real[1:4] + found.imag[1:4]), self.weights)
            error, n = bits - p, np.bincount(gates, minlength=self.GATES) + 20
            for i in range(self.CONTEXTS):
                self.weights[:, i] += self.RATE * np.bincount(gates, error * inputs[i], self.GATES) / n
            size = self.GATES * self.LEVELS
            self.adapted += np.bincount(results + size * bits.astype(np.int64), minlength=2 * size).reshape(2, size)
            np.add.at(counts, (2 * slots + bits).reshape(-1), np.float32(1))
        often = np.flatnonzero(counts > self.MOST)
        self.seen[often // 2] /= 2

    def reader(self) -> TextReader:
        return TextReader(self)


class TextReader:
    """Predicts text by what a mixer has learned, without learning more.

    Each slot's input is worked out once. Its last two bits, too small to matter, tell how
    often the slot was seen, so one read gives both."""

    def __init__(self, mixer: TextMixer):
        zeros, ones = mixer.seen.T
        self.slots = _inputs(zeros, ones, 0.1).view(np.int32) & np.int32(-4) | mixer.familiar(zeros + ones)
        self.weights = mixer.weights
        # The last table moves a probability p to p * scale + shift.
        zeros, ones = mixer.adapted
        self.scale, self.shift = 0.5 + 15 / (zeros + ones + 30), ones / (zeros + ones + 30) / 2

    def probabilities(self, tree: TokenTree, tokens: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Each token's probability after those before it."""
        out = np.ones(len(tokens))
        for at, n, bits, slots in TextMixer.blocks(tree, tokens, place):
            found = self.slots.take(slots)
            _, results, p = TextMixer.mix(found.view(np.float32), found[1:4] & 3, self.weights)
            p = p * self.scale.take(results) + self.shift.take(results)
            some = np.flatnonzero(n)  # a tree of one token has no bits
            if len(some):
                out[at + some] = np.multiply.reduceat(np.where(bits == 1, p, 1 - p), (np.cumsum(n) - n)[some], dtype=np.float64)
        return out
