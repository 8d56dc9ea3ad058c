"""A bounded memory of per-word results within one Python worker."""

from __future__ import annotations

# Entries kept before the memory starts afresh.
LIMIT = 250_000


class Remembered(dict):
    """Results of a function by argument, computed at first use; ``trim`` bounds them."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        self[key] = found = self.function(key)
        return found

    def trim(self) -> None:
        if len(self) > LIMIT:
            self.clear()
