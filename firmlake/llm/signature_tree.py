"""Set similarity self-join using dual-tree traversal of a signature tree.

Each node stores the bitwise OR of the token bitmaps in its subtree and bounds on their set sizes.
These give an upper bound on the overlap between any set under one node and any set under another,
and the traversal prunes a pair of nodes as soon as that bound is too low. Each token has its own
bit, so the bound is exact for two leaves.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

from firmlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class Node:
    """A leaf representing one set, or an internal node covering the sets of its two children.

    ``smallest`` is the minimum set size and ``most_bits`` the maximum bit count in the subtree;
    tokens unique to one set need no bit. ``label`` identifies a connected component known to
    contain all the sets, or is None.
    """

    __slots__ = ("bitmap", "smallest", "most_bits", "label", "children", "height")

    def __init__(self, bitmap: int, size: int, label: int | None) -> None:
        self.bitmap = bitmap
        self.smallest = size
        self.most_bits = bitmap.bit_count()
        self.label = label
        self.children = ()
        self.height = 0

    @classmethod
    def above(cls, left: "Node", right: "Node") -> "Node":
        """Create the parent of two nodes."""
        node = cls(left.bitmap | right.bitmap, min(left.smallest, right.smallest), None)
        node.most_bits = max(left.most_bits, right.most_bits)
        node.children, node.height = (left, right), left.height + 1
        return node


def find_spanning_edges(
    leaves: Sequence[Node], threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield label pairs forming a spanning forest of the Jaccard graph at ``threshold_pct``.

    The tree is built bottom-up, joining the two children of each new node, so similar sets should
    be adjacent in ``leaves``. Nodes that are already connected are skipped, so a cluster of
    near-duplicates takes about one comparison per member.
    """
    parent_by_label: dict[int, int] = {}

    def find_root(label: int) -> int:
        while (parent := parent_by_label.get(label)) is not None:
            parent_by_label[label] = parent_by_label.get(parent, parent)
            label = parent
        return label

    def are_connected(a: Node, b: Node) -> bool:
        return (
            a.label is not None
            and b.label is not None
            and find_root(a.label) == find_root(b.label)
        )

    def join_nodes(a: Node, b: Node) -> Iterator[tuple[int, int]]:
        if are_connected(a, b):
            return
        max_overlap = min((a.bitmap & b.bitmap).bit_count(), a.most_bits, b.most_bits)
        if 100 * max_overlap < threshold_pct * (a.smallest + b.smallest - max_overlap):
            return
        if a.height < b.height:
            a, b = b, a
        if a.children:
            for child in a.children:
                yield from join_nodes(child, b)
            label_if_connected(a)
        else:
            parent_by_label[find_root(a.label)] = find_root(b.label)
            yield a.label, b.label

    def label_if_connected(node: Node) -> None:
        if node.label is None and are_connected(*node.children):
            node.label = node.children[0].label

    level = leaves
    while len(level) > 1:
        parents = []
        for pair in batched(level, 2):
            parents.append(Node.above(*pair) if len(pair) == 2 else pair[0])
            if len(pair) == 2:
                yield from join_nodes(*pair)
                label_if_connected(parents[-1])
        level = parents
