"""Run a finite automaton over a long array of symbols with an associative scan.

Reading a symbol maps states to states, and such maps compose. All maps that symbol sequences can
produce are numbered once; an array is then read in many lanes at the same time, each lane
composing its maps without knowing its first state, and the lanes' maps are chained at the end to
give every position its state.
"""

from __future__ import annotations

import numpy as np

#: Symbols per lane; the lanes of an array advance together.
LANE = 512


class Automaton:
    """``step[state, symbol]`` is the state after reading ``symbol`` in ``state``."""

    def __init__(self, step: np.ndarray, most_maps: int = 65_536) -> None:
        states, symbols = step.shape
        maps = [tuple(range(states))]
        number = {maps[0]: 0}
        follow = []
        for at in maps:
            row = []
            for symbol in range(symbols):
                image = tuple(int(step[s, symbol]) for s in at)
                if image not in number:
                    number[image] = len(maps)
                    maps.append(image)
                row.append(number[image])
            follow.append(row)
            if len(maps) > most_maps:
                raise ValueError("the automaton's symbols produce too many different maps")
        kind = np.uint8 if len(maps) <= 256 else np.uint16
        #: Map after one more symbol, flattened by (map, symbol); one column holds positions still.
        self._width = symbols + 1
        still = np.arange(len(maps))[:, None]
        self._follow = np.hstack([np.array(follow), still]).astype(kind).ravel()
        self._image = np.array(maps, np.uint8)

    def states(self, symbols: np.ndarray, start: int = 0) -> np.ndarray:
        """The state after each symbol, beginning in state ``start``."""
        lanes = -(-len(symbols) // LANE)
        padded = np.full(lanes * LANE, self._width - 1, np.int32)
        padded[: len(symbols)] = symbols
        columns = np.ascontiguousarray(padded.reshape(lanes, LANE).T)
        reached = np.empty((LANE, lanes), self._follow.dtype)
        now = np.zeros(lanes, np.int32)
        for at in range(LANE):
            now = self._follow[now * self._width + columns[at]]
            reached[at] = now
            now = now.astype(np.int32)
        first = np.empty(lanes, np.uint8)
        state = start
        for lane, last in enumerate(now.tolist()):
            first[lane] = state
            state = int(self._image[last, state])
        return self._image[reached, first[None, :]].T.reshape(-1)[: len(symbols)]
