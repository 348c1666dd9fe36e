"""Common forms of lines that are within two edits of each other.

A form of a line has up to two of its characters blanked or left out.  Lines
within two edits share a form: a replaced character is blanked in both, an
inserted one is left out.  Long lines have too many forms to make them all, so
the line is cut into parts, and forms are made only for the one or two parts
around which other lines have the same characters: their *surroundings*.

Forms are hashed as sums over characters, times a power for the place, so those
of a part are made with a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np

from supplyshare.llm.words import mixed

_BASE = 0x9E3779B97F4A7C15
# Factors that move characters to the left by so many places.
_MOVE = {places: np.uint64(pow(_BASE, -places, 2**64)) for places in range(-1, 3)}
_BLANK = np.uint64(0xD6E8FEB86659FD93)
# "*" blanks a character, "-" leaves one out, "" changes nothing.  If both edits are in one part, the forms depend on how
# many characters the line has more than the one it is compared with; if they are in two, on how many more in each.
_ONE_PART = {0: ["**", "*", "-", ""], 1: ["*-"], 2: ["--"]}
_TWO_PARTS = {
    (0, 0): [("*", "*"), ("*", ""), ("", "*"), ("", "-"), ("-", ""), ("", "")],
    (0, 1): [("*", "-")],
    (1, 0): [("-", "*")],
    (1, -1): [("-", "")],
    (-1, 1): [("", "-")],
    (1, 1): [("-", "-")],
}


class LineForms:
    """The surroundings and forms of one line, compared with lines of its length or up to two characters less."""

    def __init__(self, line: str):
        codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.length = len(codes)
        powers = np.cumprod(np.full(self.length, _BASE, np.uint64))
        values = mixed(codes + np.uint64(1)) * powers
        self.sums = np.append(np.uint64(0), np.cumsum(values))
        self.blanked = _BLANK * powers - values

    def surroundings(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Per kind of difference in length: a key of each choice's surroundings, then start and end of its two parts.

        A choice of one part has it twice.  There are about as many parts as
        characters in each, so the choices grow with the length of the line.
        """
        sums = self.sums
        for shorter in range(3):
            length = self.length - shorter
            bounds = np.arange(isqrt(length) + 1) * length // isqrt(length)
            count = len(bounds) - 1
            one = np.arange(count)
            start, end = bounds[:-1], bounds[1:] + shorter
            rest = sums[start] + (sums[-1] - sums[end]) * _MOVE[shorter]
            yield shorter, None, self._keys(rest, length, one, one), start, end, start, end
            i, j = np.triu_indices(count, 1)
            for more in range(max(-1, shorter - 1), min(1, shorter + 1) + 1):
                start, end, low, high = bounds[i], bounds[i + 1] + more, bounds[j] + more, bounds[j + 1] + shorter
                rest = sums[start] + (sums[low] - sums[end]) * _MOVE[more] + (sums[-1] - sums[high]) * _MOVE[shorter]
                yield shorter, more, self._keys(rest, length, i, j), start, end, low, high

    @staticmethod
    def _keys(rest: np.ndarray, length: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return mixed(rest ^ mixed(((length << 32) + (i << 16) + j).astype(np.uint64)))

    def choices(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of all surroundings, and hashes of the first and the last part that each leaves out."""
        found = [
            (keys, self.sums[end] - self.sums[start], (self.sums[high] - self.sums[low]) * _MOVE[more or 0])
            for _, more, keys, start, end, low, high in self.surroundings()
        ]
        keys, first, last = (np.concatenate(column).view(np.int64) for column in zip(*found, strict=True))
        return keys, first, last

    def _changed(self, start: int, end: int, how: str) -> np.ndarray:
        """Hashes of a part with characters blanked or left out, at every choice of places."""
        sums, blanked = self.sums, self.blanked[start:end]
        whole = sums[end : end + 1] - sums[start : start + 1]
        before, after = sums[start:end] - sums[start], sums[end] - sums[start + 1 : end + 1]
        if how == "":
            return whole
        if how == "*":
            return whole + blanked
        if how == "-":
            return before + after * _MOVE[1]
        p, q = np.triu_indices(end - start, 1)
        if how == "**":
            return whole + blanked[p] + blanked[q]
        if how == "--":
            return before[p] + (before[q] - before[p] - (whole - after[p] - before[p])) * _MOVE[1] + after[q] * _MOVE[2]
        left_out = before + after * _MOVE[1]
        return np.concatenate([left_out[q] + blanked[p], left_out[p] + blanked[q] * _MOVE[1]])

    def forms(self, wanted: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Keys of the forms of the parts whose surroundings are ``wanted``, given their keys."""
        found = [np.empty(0, np.uint64)]
        for shorter, more, keys, *places in self.surroundings():
            for k in np.flatnonzero(wanted(keys.view(np.int64))):
                start, end, low, high = (int(place[k]) for place in places)
                if more is None:
                    made = [self._changed(start, end, how) for how in _ONE_PART[shorter]]
                else:
                    made = [
                        np.add.outer(self._changed(start, end, first), self._changed(low, high, last) * _MOVE[more]).ravel()
                        for first, last in _TWO_PARTS[more, shorter - more]
                    ]
                found.append(mixed(np.concatenate(made) + keys[k]))
        return np.unique(np.concatenate(found)).view(np.int64)
