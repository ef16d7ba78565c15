"""An ordered set backed by an AVL tree, with only the operations needed for best-fit packing."""

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: Any
    right: "_Node | None"
    height: int


class BalancedTree:
    """An AVL tree of comparable keys with O(log n) insertion and removal."""

    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, key) -> None:
        """Insert a key."""
        self._root = _add(self._root, key)

    def pop_at_least(self, lower_bound):
        """Remove and return the smallest key >= ``lower_bound``, or None if there is no such key."""
        self._root, key = _pop_at_least(self._root, lower_bound)
        return key


def _add(node: _Node | None, key) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_add(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _add(node.right, key))


def _pop_at_least(node: _Node | None, lower_bound) -> tuple[_Node | None, Any]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        right, key = _pop_at_least(node.right, lower_bound)
        return _rebalance(node.left, node.key, right), key
    left, key = _pop_at_least(node.left, lower_bound)
    if key is not None:
        return _rebalance(left, node.key, node.right), key
    right, successor = _pop_at_least(node.right, lower_bound)
    return left if successor is None else _rebalance(left, successor, right), node.key


def _rebalance(left: _Node | None, key, right: _Node | None) -> _Node:
    """Build a node from subtrees whose heights differ by at most two, rotating to restore the AVL invariant."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
