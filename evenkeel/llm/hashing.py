"""64-bit hashes of many spans of a byte array at once."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    done, step = 1, base
    while done < count:  # doubles what is known
        more = min(done, count - done)
        out[done : done + more] = out[:more] * np.uint64(step)
        done, step = done + more, step * step % (1 << 64)
    return out


class Spans:
    """Hashes of spans of ``data``, from sums of its bytes times powers of an odd factor."""

    _kept = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, data: np.ndarray) -> None:
        if len(Spans._kept[0]) <= len(data):
            size = len(data) + 1
            Spans._kept = _powers(_FACTOR, size), _powers(_INVERSE, size)
        up, self._down = Spans._kept
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * up[: len(data)],
                  out=self._sums[1:])

    def hash(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of every span ``begins`` to ``ends``."""
        return mix((self._sums[ends] - self._sums[begins]) * self._down[begins])

    def every(self, length: int) -> np.ndarray:
        """Hash of the span of ``length`` bytes that begins at each position where one fits."""
        count = max(len(self._sums) - length, 0)
        return mix((self._sums[length:] - self._sums[:count]) * self._down[:count])
