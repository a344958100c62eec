"""Find periodic runs in a sequence using a suffix automaton and a link-cut tree of suffix links.

The states on the path from a prefix's state to the root represent all suffixes of that prefix. Each
preferred path in the link-cut tree groups states whose last occurrence ended at the same position,
stored as the path's `colour`. Accessing the next prefix visits an amortised O(log n) such paths and
updates them to the new end position. If the distance to the previous end is at most the length of
the path's longest suffix, the two occurrences touch or overlap and end in a square (tandem repeat).
"""

from collections.abc import Hashable, Iterator, Sequence

# State 0 is the null sentinel.
_ROOT = 1


def find_maximal_runs(words: Sequence[Hashable]) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for every run of at least two periods.

    Runs are sorted by start, then period. The most recent previous occurrence gives the smallest
    period, and the longest common suffix extends back to the run's start. All squares in a run
    therefore give the same start and period, and differ only in their end position.
    """
    run_ends = {}
    for end, previous_end, length in iter_last_occurrences(words):
        if end - previous_end <= length:
            run_ends[previous_end - length, end - previous_end] = end
    return [
        (start, stop - start, period)
        for (start, period), stop in sorted(run_ends.items())
    ]


def iter_last_occurrences(words: Sequence[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Group each prefix's suffixes by last occurrence, yielding (end, previous end, max length)."""
    lengths, suffix_links, prefix_states = _build_suffix_automaton(words)
    tree = _LinkCutTree(suffix_links)
    for end, state in enumerate(prefix_states, 1):
        for deepest_state, previous_end in tree.access(state, end):
            yield end, previous_end, lengths[deepest_state]


def _build_suffix_automaton(
    words: Sequence[Hashable],
) -> tuple[list[int], list[int], list[int]]:
    """Return each state's maximum length and suffix link, and the state of each prefix."""
    lengths = [0, 0]
    suffix_links = [0, 0]
    transitions = [{}, {}]
    prefix_states, last = [], _ROOT
    for word in words:
        state, last = last, len(lengths)
        prefix_states.append(last)
        lengths.append(lengths[state] + 1)
        suffix_links.append(_ROOT)
        transitions.append({})
        while state and word not in transitions[state]:
            transitions[state][word] = last
            state = suffix_links[state]
        if not state:
            continue
        target = suffix_links[last] = transitions[state][word]
        if lengths[target] > lengths[state] + 1:
            clone = len(lengths)
            lengths.append(lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            transitions.append(transitions[target].copy())
            suffix_links[target] = suffix_links[last] = clone
            while state and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
    return lengths, suffix_links, prefix_states


class _LinkCutTree:
    """Link-cut tree storing each preferred path as a depth-keyed splay tree, coloured at its root."""

    def __init__(self, parents: Sequence[int]):
        self.parent = list(parents)
        self.left, self.right, self.colour = ([0] * len(parents) for _ in range(3))

    def access(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Expose and recolour the path to `node`, yielding each old path's deepest node and colour."""
        child = 0
        while node > _ROOT:
            old_colour = self.colour[self._splay(node)]
            if old_colour:
                yield node, old_colour
            self.colour[self.right[node]] = old_colour
            self.right[node] = child
            child, node = node, self.parent[node]
        self.colour[child] = colour

    def _splay(self, node: int) -> int:
        """Make `node` the root of its splay tree, and return the previous root."""
        parents = self.parent
        left = self.left
        right = self.right
        old_root = node
        while left[parent := parents[node]] == node or right[parent] == node:
            old_root, grandparent = parent, parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                old_root = grandparent
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == node)
                    else node
                )
            self._rotate(node)
        return old_root

    def _rotate(self, node: int) -> None:
        parents = self.parent
        left = self.left
        right = self.right
        parent = parents[node]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        opposite_side[node] = parent
        parents[inner_child], parents[parent], parents[node] = parent, node, grandparent
