"""Compute the minimum cut of a page's graph with Dinic's max-flow algorithm."""

from collections.abc import Iterable, Sequence

Residuals = list[dict[int, int]]


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the node set that maximises total gain minus the capacity of cut edges.

    A positive gain is an edge from the source, and a negative gain is an edge to the sink. Ties
    resolve to the smallest set.
    """
    source, sink = len(gains), len(gains) + 1
    residual: Residuals = [{} for _ in range(len(gains) + 2)]
    for node, gain in enumerate(gains):
        u, v = (source, node) if gain > 0 else (node, sink)
        residual[u][v], residual[v][u] = abs(gain), 0
    for u, v, capacity in edges:
        residual[u][v] = residual[u].get(v, 0) + capacity
        residual[v][u] = residual[u][v]
    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(len(gains))]


def _bfs_levels(residual: Residuals, source: int) -> dict[int, int]:
    """Return the BFS depth of each node reachable from the source over unsaturated edges."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    residual: Residuals, levels: dict[int, int], source: int, sink: int
) -> None:
    """Push flow along the shortest augmenting paths until each has a saturated edge."""
    level_graph = {
        node: [
            neighbour
            for neighbour in residual[node]
            if levels.get(neighbour) == level + 1
        ]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            path_edges = list(zip(path, path[1:], strict=False))
            flow = min(residual[u][v] for u, v in path_edges)
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
