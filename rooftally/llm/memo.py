"""Bounded memoization cache for per-word computations."""

from collections.abc import Callable
from typing import Any

_MAX_ENTRIES = 2**19
_MAX_KEY_CHARS = 48


class BoundedCache(dict):
    """Caches `function(word)` as `cache[word]`. To limit memory use, it skips long words and is cleared when full."""

    def __init__(self, function: Callable[[str], Any]):
        super().__init__()
        self._function = function

    def __missing__(self, word: str) -> Any:
        result = self._function(word)
        if len(word) <= _MAX_KEY_CHARS:
            if len(self) >= _MAX_ENTRIES:
                self.clear()
            self[word] = result
        return result
