"""Binary labelling of a small sparse graph by max-flow/min-cut."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the nodes on the source side of the minimum cut, breaking ties by the smallest source side.

    A positive terminal capacity connects a node to the source and a negative one to the sink. ``edges``
    are undirected ``(node, node, capacity)`` tuples.
    """
    excess = list(terminal_capacities)
    residual = [defaultdict(int) for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity
    source_side: set[int] = set()

    def find_augmenting_path(start: int) -> list[int]:
        """Return a BFS path to the sink, in reverse order. Nodes visited by a failed search can never reach it."""
        parent, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = [node]
                while path[-1] != start:
                    path.append(parent[path[-1]])
                return path
            for neighbour, residual_capacity in residual[node].items():
                if (
                    residual_capacity
                    and neighbour not in parent
                    and neighbour not in source_side
                ):
                    parent[neighbour] = node
                    queue.append(neighbour)
        source_side.update(queue)
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and start not in source_side
            and (path := find_augmenting_path(start))
        ):
            flow = min(
                excess[start],
                -excess[path[0]],
                *(residual[tail][head] for head, tail in pairwise(path)),
            )
            excess[start] -= flow
            excess[path[0]] += flow
            for head, tail in pairwise(path):
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return source_side
