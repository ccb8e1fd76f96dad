"""Amounts that are the sum of several smaller amounts."""

from __future__ import annotations

import numpy as np

MOST_PARTS = 4


class PartSums:
    """Sums of up to four positive whole numbers, each used as often as it is there.

    Sums of two are laid out once; three and four parts meet in the middle, so a group
    of n parts takes about n^2 steps for each amount instead of n^4.
    """

    def __init__(self, parts: list[int]):
        self.values, self.copies = np.unique(np.array(parts, dtype=np.int64), return_counts=True)
        first, second = np.triu_indices(len(self.values))
        possible = (first != second) | (self.copies[first] > 1)
        first, second = first[possible], second[possible]
        sums = self.values[first] + self.values[second]
        order = np.argsort(sums, kind="stable")
        self.sums, self.first, self.second = sums[order], first[order], second[order]

    def _within_copies(self, places: list[int]) -> bool:
        return all(places.count(p) <= self.copies[p] for p in set(places))

    def _completed(self, rest: np.ndarray, have: list[np.ndarray]) -> list[int] | None:
        """The first of ``have`` that some pair completes: pair sums equal ``rest``."""
        low = np.searchsorted(self.sums, rest, side="left")
        high = np.searchsorted(self.sums, rest, side="right")
        for at in np.flatnonzero(high > low):
            taken = [int(places[at]) for places in have]
            for pair in range(low[at], high[at]):
                together = [*taken, int(self.first[pair]), int(self.second[pair])]
                if self._within_copies(together):
                    return together
        return None

    def fewest(self, amount: int, most_parts: int = MOST_PARTS) -> list[int] | None:
        """The fewest parts, two or more, that add up to ``amount``, ascending."""
        tries = [
            lambda: self._completed(np.array([amount]), []),
            lambda: self._completed(amount - self.values, [np.arange(len(self.values))]),
            lambda: self._completed(amount - self.sums, [self.first, self.second]),
        ]
        for attempt in tries[: most_parts - 1]:
            places = attempt()
            if places is not None:
                return sorted(int(self.values[p]) for p in places)
        return None


def split_amounts(amounts: list[int], parts: list[int]) -> list[tuple[int, list[int]]]:
    """Each of ``amounts`` that is the sum of two to four of ``parts``, with the fewest.

    All parts have the sign of the amount, so each is smaller than it.
    """
    found = []
    for sign in (1, -1):
        own = [sign * p for p in parts if sign * p > 0]
        wanted = sorted({sign * a for a in amounts if sign * a > 0})
        if len(own) < 2 or not wanted:
            continue
        sums = PartSums(own)
        for amount in wanted:
            best = sums.fewest(amount)
            if best:
                found.append((sign * amount, [sign * p for p in best]))
    return found
