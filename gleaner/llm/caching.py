"""A cache for objects that tasks build once, such as automata and tokenizers."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Cached:
    """Decorates a function to keep what it returns for each set of arguments.

    Unlike the caches of ``functools``, it can be sent to workers on which this package isn't
    installed. There, each task starts with an empty cache."""

    def __init__(self, build: Callable[..., Any]):
        self.build, self.kept = build, {}

    def __call__(self, *arguments: Hashable) -> Any:
        if arguments not in self.kept:
            self.kept[arguments] = self.build(*arguments)
        return self.kept[arguments]

    def __reduce__(self) -> tuple:
        return Cached, (self.build,)
