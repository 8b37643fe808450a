"""Token ids of strings seen before."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class KnownIds:
    """The ids of numbered strings, kept end to end."""

    def __init__(self) -> None:
        self.number: dict = {}
        self.sizes, self.flat = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def add(self, strings: Sequence, sizes: np.ndarray, flat: np.ndarray) -> None:
        """Number new strings on from the last; flat holds their ids, sizes how many each has."""
        self.number.update(zip(strings, range(len(self.number), len(self.number) + len(strings))))
        self.sizes, self.flat = np.concatenate([self.sizes, sizes]), np.concatenate([self.flat, flat])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and ids of the strings of these numbers, in their order."""
        sizes = self.sizes[numbers]
        shift = (np.cumsum(self.sizes) - self.sizes)[numbers] - (np.cumsum(sizes) - sizes)
        return sizes, self.flat[np.repeat(shift, sizes) + np.arange(sizes.sum())]
