"""State that a Python worker process keeps between its tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any


def worker_state(key: Any, make: Callable[[], Any]) -> Any:
    """The object made for this key by an earlier task of this process, or a new one.

    Functions reach the workers by value with fresh globals for every task, so
    tokenizers and memos live in a module of their own.
    """
    kept = sys.modules.setdefault("cityflow_worker_state", types.ModuleType("cityflow_worker_state"))
    objects = kept.__dict__.setdefault("objects", {})
    if key not in objects:
        objects[key] = make()
    return objects[key]
