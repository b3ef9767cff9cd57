"""Brute-force reference implementations of the graph operators."""

import heapq
import math
from collections import Counter, defaultdict


def group_by_origin(edges):
    by_origin = defaultdict(list)
    for edge in edges:
        by_origin[edge.origin].append(edge)
    return by_origin


def vertices(edges):
    return {vertex for edge in edges for vertex in (edge.origin, edge.destination)}


def find_increasing_paths(edges):
    """Yield every path whose edges have distinct origins and positive, strictly increasing prices."""
    out_edges = group_by_origin(edges)
    stack = [(edge,) for edge in edges if edge.price > 0]
    while stack:
        path = stack.pop()
        yield path
        if path[-1].destination not in {edge.origin for edge in path}:
            stack += [
                (*path, edge)
                for edge in out_edges[path[-1].destination]
                if edge.price > path[-1].price
            ]


def loops(edges):
    return [
        path
        for path in find_increasing_paths(edges)
        if len(path) > 1 and path[-1].destination == path[0].origin
    ]


def name(path):
    return ",".join(str(edge.edge_id) for edge in path)


def spread(loop):
    return loop[-1].price - loop[0].price


def allocate_lots(edges):
    remaining_quantity = {edge: max(edge.quantity, 0) for edge in edges}
    lots = {}
    for loop in sorted(loops(edges), key=lambda loop: (-spread(loop), name(loop))):
        if lot_size := min(remaining_quantity[edge] for edge in loop):
            lots[loop] = lot_size
            for edge in loop:
                remaining_quantity[edge] -= lot_size
    return lots


def shortest_paths(out_edges, source, max_hops=math.inf):
    """Return the hop distance and number of shortest paths for each vertex reachable from `source`."""
    visited, frontier, hops = {}, Counter([source]), 0
    while frontier and hops <= max_hops:
        visited |= {
            vertex: (hops, path_count) for vertex, path_count in frontier.items()
        }
        next_frontier = Counter()
        for vertex, path_count in frontier.items():
            next_frontier.update(
                dict.fromkeys(
                    {edge.destination for edge in out_edges[vertex]} - visited.keys(),
                    path_count,
                )
            )
        frontier, hops = next_frontier, hops + 1
    return visited


def strongly_connected_components(edges):
    forward = group_by_origin(edges)
    backward = group_by_origin(reverse_edges(edges))
    component_by_vertex = {}
    for vertex in vertices(edges):
        if vertex not in component_by_vertex:
            members = (
                shortest_paths(forward, vertex).keys()
                & shortest_paths(backward, vertex).keys()
            )
            component_by_vertex |= dict.fromkeys(members, members)
    return component_by_vertex


def reverse_edges(edges):
    return [
        edge._replace(origin=edge.destination, destination=edge.origin)
        for edge in edges
    ]


def shortest_path_costs(edges, source):
    out_edges = group_by_origin(edges)
    costs = {}
    queue = [(0, source)]
    while queue:
        cost, vertex = heapq.heappop(queue)
        if vertex not in costs:
            costs[vertex] = cost
            for edge in out_edges[vertex]:
                heapq.heappush(queue, (cost + edge.price, edge.destination))
    return costs


def betweenness(edges):
    out_edges = group_by_origin(edges)
    paths_by_source = {
        vertex: shortest_paths(out_edges, vertex) for vertex in vertices(edges)
    }
    scores = Counter()
    for source, source_paths in paths_by_source.items():
        for intermediate, (hops_in, paths_in) in source_paths.items():
            for target, (hops_out, paths_out) in paths_by_source[intermediate].items():
                if (
                    intermediate not in (source, target)
                    and hops_in + hops_out == source_paths[target][0]
                ):
                    scores[intermediate] += (
                        paths_in * paths_out / source_paths[target][1]
                    )
    return scores


def page_rank(edges, steps, damping):
    vertex_ids = vertices(edges)
    out_edges = group_by_origin(edges)
    scores = dict.fromkeys(vertex_ids, 1 / len(vertex_ids))
    for _ in range(steps):
        contributions = dict.fromkeys(
            vertex_ids,
            sum(scores[vertex] for vertex in vertex_ids if not out_edges[vertex])
            / len(vertex_ids),
        )
        for vertex in vertex_ids:
            out_weight = float(
                sum(edge.price * edge.quantity for edge in out_edges[vertex])
            )
            for edge in out_edges[vertex]:
                contributions[edge.destination] += (
                    scores[vertex] * float(edge.price * edge.quantity) / out_weight
                )
        scores = {
            vertex: (1 - damping) / len(vertex_ids) + damping * contributions[vertex]
            for vertex in vertex_ids
        }
    return scores


def propagate_labels(edges, steps):
    adjacency = group_by_origin(edges + reverse_edges(edges))
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(steps):
        votes = {vertex: Counter([labels[vertex]]) for vertex in labels}
        for vertex in labels:
            votes[vertex].update(labels[edge.destination] for edge in adjacency[vertex])
        labels = {
            vertex: min((-count, label) for label, count in votes[vertex].items())[1]
            for vertex in labels
        }
    return labels
