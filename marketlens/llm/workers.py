"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any

import pyarrow as pa

REMEMBERED_LENGTH = 64

_held: tuple[Callable, str, Any] | None = None
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it


def held(build: Callable[[str], Any], definition: str) -> Any:
    """``build(definition)``, made once in each worker and kept until the worker needs another one.

    Only one is held at a time, so the models of several jobs do not add up in workers
    that Spark uses again. ``build`` must be a function of a module.
    """
    global _held
    if _held is None or _held[0] is not build or _held[1] != definition:
        release()
        _held = (build, definition, build(definition))
    return _held[2]


def release() -> None:
    """Drop what the worker holds, before work that needs none of it, and return freed memory to the system."""
    global _held
    _held = None
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


class Recent(dict):
    """Answers of ``find`` for short texts, of which those asked for lately are remembered.

    Once ``size`` answers are held they become the older half, from which an answer
    returns when it is asked for again; the older half before it is dropped.
    """

    def __init__(self, find: Callable[[str], Any], size: int):
        super().__init__()
        self.find, self.size, self.older = find, size, {}

    def __missing__(self, key: str) -> Any:
        answer = self.older.get(key)
        if answer is None:
            answer = self.find(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = answer
        return answer
