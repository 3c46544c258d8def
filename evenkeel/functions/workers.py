"""Objects that a caller's function makes once per Python worker."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Generic, TypeVar

T = TypeVar("T")

_MADE: dict[str, object] = {}


class PerWorker(Generic[T]):
    """Holds ``make``, to be called when a worker first needs its result.

    The key is drawn where the holder is made and travels with it to the workers, so two functions
    never share a result, even when the same code has made both.
    """

    def __init__(self, make: Callable[[], T]) -> None:
        self._make = make
        self._key = uuid.uuid4().hex

    def get(self) -> T:
        if self._key not in _MADE:
            _MADE[self._key] = self._make()
        return _MADE[self._key]
