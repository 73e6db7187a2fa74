"""A bounded memory of results, kept by a Python worker from task to task."""

from __future__ import annotations

import sys
from collections.abc import Callable


class Memo(dict):
    """Results of a function by its argument. Once they take about `limit`
    bytes, it starts afresh, so rare arguments cannot fill the worker's
    memory. Texts longer than 60 characters are computed each time."""

    def __init__(self, function: Callable, limit: int = 48 << 20):
        super().__init__()
        self.function, self.limit, self.taken = function, limit, 0

    def __missing__(self, key):
        value = self.function(key)
        if not isinstance(key, str) or len(key) <= 60:
            if self.taken >= self.limit:
                self.clear()
                self.taken = 0
            self[key] = value
            self.taken += sys.getsizeof(key) + sys.getsizeof(value) + 100  # and the entry itself
        return value
