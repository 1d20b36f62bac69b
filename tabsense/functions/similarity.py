"""String similarity on a 0 to 100 scale, from the longest common subsequence.

``score(a, b)`` is ``200 * L / (len a + len b)`` rounded half up, with ``L`` the
length of the longest common subsequence in code points; in integers
``(400 L + n) // (2 n)``. ``partial_score`` is the best ``score`` of the shorter
string against every equally long window of the longer one.

L is computed bit-parallel (Hyyrö's form of Allison and Dix, 1986): one string is
held as bits, and each character of the other costs a few integer operations.
``Texts`` does this for many strings at once, one per place of an array.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

WORD_BITS = 64  # terms up to this length are compared with all texts at once


def char_masks(pattern: str) -> dict[str, int]:
    """Bit ``i`` of ``masks[c]`` is set when ``pattern[i] == c``."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(pattern):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def lcs_length(a: str, b: str) -> int:
    masks, full = char_masks(a), (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def rounded(lcs, n):
    """The score for a common subsequence of ``lcs`` in strings of ``n`` characters together."""
    return (400 * lcs + n) // (2 * n)


def score(a: str, b: str) -> int:
    """Whole-string similarity, 0 when either string is empty."""
    return rounded(lcs_length(a, b), len(a) + len(b)) if a and b else 0


def partial_score(a: str, b: str) -> int:
    """Best ``score`` of the shorter string against each equally long window of the longer."""
    short, long = sorted((a, b), key=len)
    if not short or short in long:
        return 100 if short else 0
    return max(score(short, long[i:i + len(short)]) for i in range(len(long) - len(short) + 1))


def least_lcs(n: int, threshold: int) -> int:
    """The shortest common subsequence that brings strings of ``n`` characters together above ``threshold``."""
    return -(-(2 * n * (threshold + 1) - n) // 400)


class Texts:
    """Strings that terms are compared with, as numbers, shortest first."""

    def __init__(self, texts: list[str]):
        self.order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
        self.texts = [texts[i] for i in self.order]
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        points = np.frombuffer("".join(self.texts).encode("utf-32-le", "surrogatepass"), "<u4")
        self.alphabet, codes = np.unique(points, return_inverse=True)
        self.codes = codes.astype(np.int32)
        self.text_of = np.repeat(np.arange(len(self.texts)), self.lengths)

    def in_given_order(self, best: np.ndarray) -> np.ndarray:
        out = np.zeros(len(best), np.int64)
        out[self.order] = best
        return out

    def _masks(self, term: str) -> np.ndarray:
        """For each character of the alphabet, the bits of its places in ``term``."""
        table = np.zeros(len(self.alphabet), np.uint64)
        for ch, mask in char_masks(term).items():
            at = np.searchsorted(self.alphabet, ord(ch))
            if at < len(self.alphabet) and self.alphabet[at] == ord(ch):
                table[at] = mask
        return table

    def _in_common(self, terms: list[str]) -> Iterator[tuple[str, np.ndarray]]:
        """Each term with how many characters every text shares with it, in any order: no common subsequence is longer."""
        terms = [term for term in terms if term]
        known = {chr(c): i for i, c in enumerate(self.alphabet)}
        used = sorted({known[ch] for term in terms for ch in term if ch in known})
        row = np.full(len(self.alphabet), len(used), np.int64)
        row[used] = np.arange(len(used))
        held = np.bincount(row[self.codes] * len(self.texts) + self.text_of, minlength=(len(used) + 1) * len(self.texts))
        held = held.reshape(len(used) + 1, len(self.texts))
        for term in terms:
            common = np.zeros(len(self.texts), np.int64)
            for ch, n in Counter(term).items():
                if ch in known:
                    common += np.minimum(held[row[known[ch]]], n)
            yield term, common

    def best_scores(self, terms: list[str], threshold: int) -> np.ndarray:
        """Per text the best ``score`` over ``terms`` where that is above ``threshold``, else 0."""
        best = np.zeros(len(self.texts), np.int64)
        for term, common in self._in_common(terms):
            n = self.lengths + len(term)
            able = np.flatnonzero(rounded(common, n) > threshold)
            if len(term) > WORD_BITS:
                found = np.array([score(self.texts[i], term) for i in able], np.int64)
            else:
                table = self._masks(term)
                left = np.full(len(able), (1 << len(term)) - 1, np.uint64)
                lengths, starts = self.lengths[able], self.starts[able]
                for place in range(lengths.max(initial=0)):
                    longer = np.searchsorted(lengths, place, side="right")
                    v = left[longer:]
                    u = v & table[self.codes[starts[longer:] + place]]
                    left[longer:] = (v + u) | (v - u)
                found = rounded(len(term) - _count(left, len(term)), n[able])
            best[able] = np.maximum(best[able], found)
        return self.in_given_order(np.where(best > threshold, best, 0))

    def best_partial_scores(self, terms: list[str], threshold: int) -> np.ndarray:
        """Per text the best ``partial_score`` over ``terms`` where that is above ``threshold``, else 0."""
        best = np.zeros(len(self.texts), np.int64)
        for term, common in self._in_common(terms):
            size = np.minimum(self.lengths, len(term))
            able = np.flatnonzero(rounded(common, 2 * np.maximum(size, 1)) > threshold)
            if len(term) > WORD_BITS:
                best[able] = np.maximum(best[able], [partial_score(self.texts[i], term) for i in able])
            elif len(able):
                table = self._masks(term)
                shorter = np.searchsorted(self.lengths[able], len(term))
                self._windows_of_texts(able[shorter:], len(term), table, threshold, best)
                for length in np.unique(self.lengths[able[:shorter]]):
                    self._windows_of_term(able[self.lengths[able] == length], int(length), len(term), table, best)
        return self.in_given_order(np.where(best > threshold, best, 0))

    def _windows_of_texts(self, rows: np.ndarray, size: int, table: np.ndarray, threshold: int, best: np.ndarray) -> None:
        """Compare a term with the windows of texts that hold enough of its characters."""
        if not len(rows):
            return
        lengths = self.lengths[rows]
        first = np.cumsum(lengths) - lengths
        masks = table[self.codes[np.repeat(self.starts[rows] - first, lengths) + np.arange(lengths.sum())]]
        text_of = np.repeat(rows, lengths)
        shared = np.concatenate([[0], np.cumsum(masks != 0)])
        inside = text_of[:len(masks) - size + 1] == text_of[size - 1:]
        at = np.flatnonzero(inside & (shared[size:] - shared[:-size] >= least_lcs(2 * size, threshold)))
        left = np.full(len(at), (1 << size) - 1, np.uint64)
        for place in range(size):
            u = left & masks[at + place]
            left = (left + u) | (left - u)
        np.maximum.at(best, text_of[at], rounded(size - _count(left, size), 2 * size))

    def _windows_of_term(self, rows: np.ndarray, length: int, size: int, table: np.ndarray, best: np.ndarray) -> None:
        """Compare texts that are shorter than a term with all its windows at once."""
        shifts = np.arange(size - length + 1, dtype=np.uint64)
        full = np.uint64((1 << length) - 1)
        left = np.full((len(rows), len(shifts)), full)
        for place in range(length):
            u = left & (table[self.codes[self.starts[rows] + place]][:, None] >> shifts) & full
            left = (left + u) | (left - u)
        best[rows] = np.maximum(best[rows], rounded(length - _count(left, length), 2 * length).max(1))


def _count(bits: np.ndarray, size: int) -> np.ndarray:
    """Set bits among the lowest ``size``."""
    return np.bitwise_count(bits & np.uint64((1 << size) - 1)).astype(np.int64)
