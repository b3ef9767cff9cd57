"""Routines that run inside tasks, on pieces of a graph that the calling operator has made small."""

import math
import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks carry this code with them, so the package need not be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def factorize_endpoints(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct codes, and each edge's origin and destination as positions among them."""
    ends = pa.concat_arrays(
        [*edges["origin"].chunks, *edges["destination"].chunks]
    ).dictionary_encode()
    origins, destinations = ends.indices.to_numpy().reshape(2, -1)
    return ends.dictionary, origins, destinations


def compute_strong_components(
    size: int, origins: np.ndarray, destinations: np.ndarray
) -> np.ndarray:
    """For every vertex, one member of its strongly connected component, by Kosaraju's two searches."""

    def search(
        starts: Iterable[int], tails: np.ndarray, heads: np.ndarray
    ) -> tuple[list[int], list[int]]:
        unexplored: list[list[int]] = [[] for _ in range(size)]
        for tail, head in zip(tails.tolist(), heads.tolist()):
            unexplored[tail].append(head)
        found_from, finished = [-1] * size, []
        for start in starts:
            trail = [start] if found_from[start] < 0 else []
            while trail:
                found_from[trail[-1]] = start
                if not unexplored[trail[-1]]:
                    finished.append(trail.pop())
                elif found_from[head := unexplored[trail[-1]].pop()] < 0:
                    trail.append(head)
        return found_from, finished

    _, finished = search(range(size), origins, destinations)
    return np.array(search(reversed(finished), destinations, origins)[0])


def compute_matrix_betweenness(
    size: int, origins: np.ndarray, destinations: np.ndarray
) -> np.ndarray:
    """The betweenness of every vertex. Row s of each matrix belongs to the search from source s."""
    linked = np.zeros((size, size))
    linked[origins, destinations] = 1

    paths = np.eye(size)
    distance = np.zeros((size, size), int)
    frontier = np.eye(size)
    depth = 0
    while frontier.any():
        depth += 1
        frontier = (frontier @ linked) * (paths == 0)
        paths += frontier
        distance[frontier > 0] = depth

    dependency = np.zeros((size, size))
    for level in range(depth - 1, 1, -1):
        pull = np.divide(
            1 + dependency, paths, out=np.zeros_like(paths), where=distance == level
        )
        dependency += (pull @ linked.T) * paths * (distance == level - 1)
    return dependency.sum(axis=0)


def allocate_sequentially(loops: Iterable[list[dict]]) -> list[int]:
    """The lot of each loop, given as its edges' `edge_id` and `quantity`, when they take turns."""
    left, lots = {}, []
    for edges in loops:
        lots.append(
            min(left.setdefault(edge["edge_id"], edge["quantity"]) for edge in edges)
        )
        for edge in edges:
            left[edge["edge_id"]] -= lots[-1]
    return lots


def solve_max_circulation(routes: Sequence[tuple[str, str, int]]) -> list[int]:
    """For each (origin, destination, capacity), its share of a circulation with the largest total.

    What does not circulate must carry the balances, so this finds the smallest flow that does, by pushing it
    along shortest paths. Among those, fewer arcs count as shorter, which leaves each phase without cycles.
    """
    numbers = {
        code: number
        for number, code in enumerate(
            sorted({end for route in routes for end in route[:2]}), 2
        )
    }
    source, sink, size = 0, 1, len(numbers) + 2
    heads = []
    room = []
    lengths = []
    leaving = [[] for _ in range(size)]
    balances = [0] * size

    def add_arc(tail: int, head: int, capacity: int, cost: int) -> None:
        for start, end, free, length in (
            (tail, head, capacity, 1 + cost * size),
            (head, tail, 0, 1 - cost * size),
        ):
            leaving[start].append(len(heads))
            heads.append(end)
            room.append(free)
            lengths.append(length)

    def distances() -> list[float]:
        found = [0] + [math.inf] * (size - 1)
        changed = {source}
        while changed:
            tails, changed = changed, set()
            for tail, arc in (
                (tail, arc) for tail in tails for arc in leaving[tail] if room[arc]
            ):
                if found[tail] + lengths[arc] < found[heads[arc]]:
                    found[heads[arc]] = found[tail] + lengths[arc]
                    changed.add(heads[arc])
        return found

    for origin, destination, capacity in routes:
        add_arc(numbers[origin], numbers[destination], capacity, 1)
        balances[numbers[origin]] += capacity
        balances[numbers[destination]] -= capacity
    for vertex, balance in enumerate(balances):
        if balance:
            add_arc(
                *((source, vertex) if balance > 0 else (vertex, sink)), abs(balance), 0
            )

    while (distance := distances())[sink] < math.inf:
        untried = [
            [
                arc
                for arc in arcs
                if room[arc] and distance[tail] + lengths[arc] == distance[heads[arc]]
            ]
            for tail, arcs in enumerate(leaving)
        ]
        path = [source]
        while untried[source]:
            if path[-1] == sink:
                pushed = min(room[untried[tail][-1]] for tail in path[:-1])
                for tail in path[:-1]:
                    arc = untried[tail][-1]
                    room[arc] -= pushed
                    room[arc ^ 1] += pushed
                    if not room[arc]:
                        untried[tail].pop()
                path = [source]
            elif untried[path[-1]]:
                path.append(heads[untried[path[-1]][-1]])
            else:
                path.pop()
                untried[path[-1]].pop()
    return room[: 2 * len(routes) : 2]
