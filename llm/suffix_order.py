"""Sorting long strings with long common prefixes: shallow first, then deep."""

from __future__ import annotations

import numpy as np

SHALLOW = 24


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class _Branch:
    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict[int, _Branch | list[int]]) -> None:
        self.depth, self.children = depth, children


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Sorted order by a trie that stores only where strings branch.

    A new string first follows the branching bytes to some leaf without looking at the rest; one
    comparison with that leaf's string then tells where it really leaves the trie.
    """
    at = lambda s, depth: s[depth] if depth < len(s) else -1
    root: _Branch | list[int] = [0]
    for k in range(1, len(strings)):
        own, node = strings[k], root
        while isinstance(node, _Branch):
            node = node.children.get(at(own, node.depth)) or next(iter(node.children.values()))
        other = strings[node[0]]
        if own == other:
            node.append(k)
            continue
        depth, above, node = common_prefix(own, other), None, root
        while isinstance(node, _Branch) and node.depth < depth:
            above, node = node, node.children[at(own, node.depth)]
        if isinstance(node, _Branch) and node.depth == depth:
            node.children[at(own, depth)] = [k]
            continue
        branch = _Branch(depth, {at(other, depth): node, at(own, depth): [k]})
        if above is None:
            root = branch
        else:
            above.children[at(own, above.depth)] = branch
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack += [node.children[c] for c in sorted(node.children, reverse=True)]
        else:
            order += node
    return order


def deep_shallow_sort(groups: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order by group, then string; and for each place the prefix shared with the string before it.

    The first bytes are compared eight at a time, a key after the other; only strings that still
    tie go on to the trie.  The shared prefix is -1 where a group begins.
    """
    heads = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), ">u8").reshape(len(strings), -1).astype(np.uint64)
    order = np.lexsort([*heads.T[::-1], groups])
    sorted_heads, sorted_groups = heads[order], groups[order]
    new_group = np.append(True, sorted_groups[1:] != sorted_groups[:-1]) if len(order) else np.zeros(0, bool)
    new_head = new_group.copy()
    new_head[1:] |= (sorted_heads[1:] != sorted_heads[:-1]).any(axis=1)
    starts = np.flatnonzero(new_head)
    ends = np.append(starts[1:], len(order))
    for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
        tied = order[a:b]
        order[a:b] = tied[blind_trie_order([strings[i] for i in tied.tolist()])]
    places = order.tolist()
    shared = [-1 if fresh else common_prefix(strings[places[k - 1]], strings[places[k]]) for k, fresh in enumerate(new_group.tolist())]
    return order, np.array(shared, np.int64)
