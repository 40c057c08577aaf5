"""A non-recursive ternary search tree over integer sequences (Bentley and Sedgewick 1997)."""

from collections.abc import Iterator, Sequence

ROOT = 0
# The root is never a child, so its index doubles as the null link.
_NO_LINK = ROOT


class TernarySearchTree:
    """A tree with one node per distinct prefix of the sequences; `ends[i]` is the terminal node of sequence i.

    The continuations of a prefix form a binary search tree keyed on `symbol`, rooted at the prefix's `equal` link.
    The sequences must be sorted: inserting the median of every range first keeps those search trees balanced.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.symbol = [-1]
        self.lower = [_NO_LINK]
        self.equal = [_NO_LINK]
        self.higher = [_NO_LINK]
        self.ends = [ROOT] * len(sequences)
        ranges = [(0, len(sequences))]
        while ranges:
            start, stop = ranges.pop()
            if start < stop:
                median = (start + stop) // 2
                self.ends[median] = self._insert(sequences[median])
                ranges += (median + 1, stop), (start, median)

    def __len__(self) -> int:
        return len(self.symbol)

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield (node, parent) for every non-root node, parents first. The parent is the prefix one symbol shorter."""
        stack = [(self.equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != _NO_LINK:
                yield node, parent
                stack += (
                    (self.higher[node], parent),
                    (self.equal[node], node),
                    (self.lower[node], parent),
                )

    def _insert(self, sequence: Sequence[int]) -> int:
        node, symbols = ROOT, self.symbol
        for symbol in sequence:
            links, previous = self.equal, node
            while (node := links[previous]) != _NO_LINK and symbols[node] != symbol:
                links = self.lower if symbol < symbols[node] else self.higher
                previous = node
            if node == _NO_LINK:
                node = links[previous] = len(symbols)
                symbols.append(symbol)
                for child_links in (self.lower, self.equal, self.higher):
                    child_links.append(_NO_LINK)
        return node
