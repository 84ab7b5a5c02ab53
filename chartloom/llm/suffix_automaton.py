"""Track the last occurrence of each suffix of a growing sequence in amortised logarithmic time.

The suffixes of the current sequence are the states on one path of a suffix automaton's suffix link
tree. Each state's *colour* is the last end position of its strings, and appending a symbol recolours
that whole path. States with the same colour also form a path, so this is the *access* operation of
a link-cut tree (Sleator and Tarjan, 1985), which visits each colour on the path exactly once.
"""

from __future__ import annotations

from collections.abc import Hashable

_NONE, _ROOT = 0, 1


class SuffixAutomaton:
    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}, {}]
        self._links = [_NONE, _NONE]
        self._longest = [0, 0]
        self._whole = _ROOT
        self._paths = _LinkCutTree()

    def append(self, symbol: Hashable) -> list[tuple[int, int]]:
        """Append a symbol and return a (distance, length) pair for each recoloured segment.

        The suffix of that length last ended ``distance`` positions earlier, and no longer suffix
        ended there.
        """
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        state, end = self._whole, max_lengths[self._whole] + 1
        self._whole = self._add_state({}, _ROOT, end)
        while state and symbol not in transitions[state]:
            transitions[state][symbol] = self._whole
            state = suffix_links[state]
        if state:
            suffix_links[self._whole] = self._state_after(state, symbol)
        segments = self._paths.attach(
            self._whole, suffix_links[self._whole], colour=end
        )
        return [
            (end - colour, max_lengths[state])
            for state, colour in segments
            if state != _ROOT
        ]

    def _state_after(self, state: int, symbol: Hashable) -> int:
        """Return the state whose longest string is ``state``'s plus ``symbol``, cloning if needed."""
        transitions = self._moves
        suffix_links = self._links
        target = transitions[state][symbol]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(
            transitions[target].copy(), suffix_links[target], length
        )
        suffix_links[target] = clone
        self._paths.insert(clone, above=target)
        while state and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        self._paths.add_node()
        return len(self._links) - 1


class _LinkCutTree:
    """A link-cut tree with nodes numbered in insertion order.

    Each single-colour path is a splay tree, with shallower nodes on the left. Its root stores the
    colour, and the root's parent entry is the path-parent pointer.
    """

    def __init__(self) -> None:
        self._parent = [_NONE, _NONE]
        self._left = [_NONE, _NONE]
        self._right = [_NONE, _NONE]
        self._colour = [0, 0]

    def add_node(self) -> None:
        self._parent.append(_NONE)
        self._left.append(_NONE)
        self._right.append(_NONE)
        self._colour.append(0)

    def insert(self, node: int, above: int) -> None:
        """Insert a new ``node`` as the parent of ``above``, with the same colour."""
        self._splay(above)
        if left_child := self._left[above]:
            self._left[node], self._parent[left_child] = left_child, node
        self._left[above], self._parent[node] = node, above

    def attach(self, leaf: int, parent: int, colour: int) -> list[tuple[int, int]]:
        """Attach a new leaf to ``parent`` and recolour its path to the root.

        Returns the deepest node and previous colour of each recoloured segment.
        """
        parents = self._parent
        right = self._right
        colours = self._colour
        parents[leaf], child, segments = parent, leaf, []
        while node := parents[child]:
            self._splay(node)
            segments.append((node, colours[node]))
            # The deeper nodes split off into a separate path and keep the old colour.
            colours[right[node]] = colours[node]
            right[node], child = child, node
        colours[child] = colour
        self._splay(leaf)
        return segments

    def _splay(self, node: int) -> None:
        parents = self._parent
        left = self._left
        right = self._right
        while left[parent := parents[node]] == node or right[parent] == node:
            grandparent = parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                is_zig_zig = (left[grandparent] == parent) == (left[parent] == node)
                self._rotate(parent if is_zig_zig else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        parents = self._parent
        left = self._left
        right = self._right
        parent = parents[node]
        grandparent = parents[parent]
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        same_side[parent] = inner_child = opposite_side[node]
        if inner_child:
            parents[inner_child] = parent
        opposite_side[node], parents[parent], parents[node] = parent, node, grandparent
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        else:
            self._colour[node] = self._colour[parent]
