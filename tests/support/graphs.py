"""Brute-force reference implementations of the graph operators."""

from collections import defaultdict
from collections.abc import Iterable


def build_adjacency_list(memberships: Iterable[tuple]) -> dict:
    members = defaultdict(set)
    neighbours = defaultdict(set)
    for node, group in memberships:
        neighbours[node].add(node)
        if group is not None:
            members[group].add(node)
    for nodes in members.values():
        for node in nodes:
            neighbours[node] |= nodes
    return neighbours


def compute_distances(start, neighbours: dict) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def find_connected_components(neighbours: dict) -> set[frozenset]:
    return {frozenset(compute_distances(node, neighbours)) for node in neighbours}


def find_nearest_sources(sources: Iterable, neighbours: dict) -> dict:
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, distance in compute_distances(source, neighbours).items():
            candidates_by_node[node].append((distance, source))
    return {node: min(candidates) for node, candidates in candidates_by_node.items()}
