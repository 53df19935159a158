"""One large helper kept in a Python worker from task to task."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_KEPT: dict[Any, Any] = {}


def release() -> None:
    """Drop what this worker keeps; a task that needs much memory itself begins with this."""
    _KEPT.clear()


def kept(key: Any, build: Callable[[], Any]) -> Any:
    """What ``build`` returned for ``key`` in this worker; any other helper is dropped."""
    if key not in _KEPT:
        release()
        _KEPT[key] = build()
    return _KEPT[key]
