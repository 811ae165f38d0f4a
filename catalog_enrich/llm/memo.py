"""A bounded memory for results that depend on one word."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Computes the value of a key once; starts afresh when it holds ``most`` keys.

    Texts of more than ``longest`` characters are not remembered.
    """

    def __init__(self, compute: Callable, most: int = 1 << 19, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, key):
        if isinstance(key, str) and len(key) > self.longest:
            return self.compute(key)
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value
