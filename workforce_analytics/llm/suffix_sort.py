"""Alphabetical order of suffixes, by a mergesort whose comparisons look at hashes.

A table of prefix hashes gives the polynomial hash of any stretch of a text in constant time.  How far two
suffixes agree is then found by binary search, so a comparison takes logarithmically many
steps instead of one for each byte.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)

# Bytes at the front of a suffix that are sorted as one number before any merging.
HEAD = 8

# Suffixes merged at once; as many stay in a processor's cache.
MERGED = 100_000


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if n > _powers.shape[1]:
        steps = np.ones((2, 1 << max(n.bit_length(), 17)), np.uint64)
        steps[0, 1:], steps[1, 1:] = BASE, INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[0, :n], _powers[1, :n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of the bytes before each position."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(len(data))[0], out=out[1:])
    return out


def hashes_of_runs(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position, the same wherever they stand."""
    prefixes = prefix_hashes(data)
    n = len(prefixes) - length
    return (prefixes[length:] - prefixes[:n]) * powers(n)[1]


class Suffixes:
    """Suffixes of ``raw``, compared over their first ``longest`` bytes; each must have as many."""

    def __init__(self, raw: bytes, longest: int):
        self.raw = raw
        self.data = np.frombuffer(raw, np.uint8)
        self.longest = longest
        self.prefixes = prefix_hashes(self.data)
        self.powers, self.scale = powers(len(self.prefixes))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of bytes that the suffixes at ``a`` and at ``b`` share from their start."""
        # Powers of the base stand for positions; the ratio moves what is hashed at a to b.
        ratio = self.scale.take(a) * self.powers.take(b)
        offset = self.prefixes.take(a) * ratio - self.prefixes.take(b)
        shared, left = np.zeros(len(a), np.int64), self.longest
        while left:
            half = (left + 1) // 2
            end = shared + half
            same = self.prefixes.take(a + end) * ratio - self.prefixes.take(b + end) == offset
            shared += half * same
            left //= 2
        return shared

    def smaller(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` comes before the one at ``b``."""
        shared = self.common(a, b)
        at = np.minimum(shared, self.longest - 1)
        return (shared < self.longest) & (self.data.take(a + at) < self.data.take(b + at))

    def heads(self, places: np.ndarray) -> np.ndarray:
        """The first bytes of each suffix as a number of the same order."""
        out = np.zeros(len(places), np.uint64)
        for k in range(min(HEAD, self.longest)):
            out = out << np.uint64(8) | self.data[places + k]
        return out

    def merge_sort(self, places: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Sort the suffixes at ``places`` within blocks; ``first`` and ``last`` (excluded) bound each one's block."""
        places = places.copy()
        live = np.arange(len(places))
        width = 1
        while len(live := live[last[live] - first[live] > width]):
            run = (live - first[live]) // width
            right = first[live] + (run + 1) * width
            moves = (run % 2 == 0) & (right < last[live])
            left, right = live[moves], right[moves]
            # Each suffix of a left run goes behind those of the right run that are smaller.
            low, high = right.copy(), np.minimum(right + width, last[left])
            # Two runs are often in order as they stand; one comparison tells.
            unsorted = self.smaller(places[right[::width]], places[right[::width] - 1])
            searched = np.flatnonzero(np.repeat(unsorted, width))
            while len(searched := searched[low[searched] < high[searched]]):
                middle = (low[searched] + high[searched]) >> 1
                behind = self.smaller(places[middle], places[left[searched]])
                low[searched] = np.where(behind, middle + 1, low[searched])
                high[searched] = np.where(behind, high[searched], middle)
            # Places within a run never fall, so that no suffix is lost where a hash deceives.
            target = np.flatnonzero(moves) + np.maximum.accumulate(low) - right
            free = np.ones(len(live), bool)
            free[target] = False
            before, merged = places[live], np.empty_like(live)
            merged[target], merged[free] = before[moves], before[~moves]
            places[live] = merged
            width *= 2
        return places

    def sort(self, places: np.ndarray) -> np.ndarray:
        """``places`` in alphabetical order of their suffixes."""
        heads = self.heads(places)
        order = np.argsort(heads, kind="stable")
        heads, places = heads[order], places[order]
        starts = np.flatnonzero(np.append(True, heads[1:] != heads[:-1]))
        ends = np.append(starts[1:], len(places))
        block = 0
        while block < len(starts):
            begin = starts[block]
            after = max(block + 1, int(np.searchsorted(ends, begin + MERGED, "right")))
            sizes = ends[block:after] - starts[block:after]
            first, last = (np.repeat(edge[block:after] - begin, sizes) for edge in (starts, ends))
            places[begin : ends[after - 1]] = self.merge_sort(places[begin : ends[after - 1]], first, last)
            block = after
        return places

    def verified(self, ordered: np.ndarray, shared: np.ndarray) -> bool:
        """Whether the bytes bear out that ``ordered`` is sorted and that neighbours have ``shared`` bytes in common.

        Where neighbours stay equally far apart from one place to the next, their common bytes are compared only once.
        """
        before, after = ordered[:-1], ordered[1:]
        differ = shared < self.longest
        if (self.data[before[differ] + shared[differ]] >= self.data[after[differ] + shared[differ]]).any():
            return False
        alike = np.flatnonzero(shared)
        alike = alike[np.argsort(after[alike])]
        here, there, reach = after[alike], before[alike], after[alike] + shared[alike]
        begins = np.flatnonzero(np.append(True, (np.diff(here) > 1) | (np.diff(there - here) != 0))) if len(here) else here
        reach = np.maximum.reduceat(reach, begins) if len(here) else here
        runs = zip(here[begins].tolist(), there[begins].tolist(), (reach - here[begins]).tolist(), strict=True)
        return all(self.raw[a : a + size] == self.raw[b : b + size] for a, b, size in runs)
