"""A double-array trie over byte strings (Aoe, 1989), with search vectorised over start offsets."""

from collections import defaultdict, deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np


class Trie(NamedTuple):
    """Byte `b` transitions from `state` to `t = base[state] + b` if `check[t] == state`."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def prefixes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key match in `data`, shortest first.

        `data` must end with a sentinel byte that appears in no key.
        """
        starts = np.arange(len(data), dtype=np.int32)
        states = np.zeros(len(data), np.int32)
        matches = []
        depth = 0
        while starts.size:
            next_states = self.base.take(states) + data[depth:].take(starts)
            active = np.flatnonzero(self.check.take(next_states) == states)
            starts = starts[active]
            states = next_states[active]
            depth = depth + 1
            values = self.value.take(states)
            terminal = np.flatnonzero(values >= 0)
            matches.append(
                (starts[terminal], starts[terminal] + depth, values[terminal])
            )
        return tuple(map(np.concatenate, zip(*matches)))


def build_trie(values: Mapping[bytes, int]) -> Trie:
    """Build a trie from a mapping of non-empty keys to non-negative values."""
    base, check, value = {}, {}, {}
    # Track the next slot to try per child count, so that nodes with few children fill the gaps.
    next_slot = defaultdict(lambda: 256)
    queue = deque([(0, 0, sorted(values))])
    while queue:
        state, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            value[state] = values[keys.pop(0)]
        children = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not children:
            continue
        offset = next_slot[len(children)] - min(children)
        while any(offset + byte in check for byte in children):
            offset += 1
        base[state], next_slot[len(children)] = offset, offset + min(children) + 1
        for byte, group in children.items():
            check[offset + byte] = state
            queue.append((offset + byte, depth + 1, group))

    def to_dense(slots: dict[int, int], fill_value: int) -> np.ndarray:
        array = np.full(max(check, default=0) + 256, fill_value, np.int32)
        array[list(slots)] = list(slots.values())
        return array

    return Trie(to_dense(base, 0), to_dense(check, -1), to_dense(value, -1))
