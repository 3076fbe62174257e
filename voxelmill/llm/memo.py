"""A bounded memoisation cache for integer functions, with batch lookups for arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_MAX_ENTRIES = 1_000_000


class MemoCache(dict):
    """A cache where `cache[key]` returns `function(key)`. All entries are evicted when it reaches the size limit."""

    def __init__(self, function: Callable[[int], int]):
        super().__init__()
        self._function = function

    def __missing__(self, key: int) -> int:
        if len(self) >= _MAX_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value

    def of_all(self, keys: np.ndarray) -> np.ndarray:
        """Return the result for each element of `keys`, with one lookup per distinct key."""
        encoded = pa.array(keys).dictionary_encode()
        results = np.fromiter(
            map(self.__getitem__, encoded.dictionary.to_numpy().tolist()), np.int64
        )
        return results.take(encoded.indices.to_numpy())
