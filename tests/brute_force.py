"""Brute-force reference implementations of the algorithms under test."""

import numpy as np


def distances(points, other_points):
    """Return the great-circle distance matrix, in metres, of ``points`` to ``other_points``."""
    lat_a, lng_a = np.radians(points).T[:, :, None]
    lat_b, lng_b = np.radians(other_points).T[:, None, :]
    lng_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lng_b - lng_a) / 2) ** 2
    haversine = np.sin((lat_b - lat_a) / 2) ** 2 + lng_term
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(1, haversine)))


def rounded_distances_m(points, other_points):
    return np.floor(distances(points, other_points) + 0.5).astype(int)


def distance_to_arc_m(points, start, end):
    """Return each point's distance to the great-circle arc ``start``-``end``, in rounded metres."""

    def to_unit_vectors(coords):
        lat, lng = np.radians(coords).T
        return np.stack(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], -1
        )

    endpoint_dist = rounded_distances_m(points, [start, end]).min(axis=1)
    if start == end:
        return endpoint_dist
    vectors, (a, b) = to_unit_vectors(points), to_unit_vectors([start, end])
    normal = np.cross(a, b - a) / np.linalg.norm(np.cross(a, b - a))
    projects_onto_arc = (vectors @ np.cross(normal, a) > 0) & (
        vectors @ np.cross(normal, b) < 0
    )
    cross_track_dist = np.floor(
        6_371_000 * np.arcsin(np.abs(vectors @ normal)) + 0.5
    ).astype(int)
    return np.where(projects_onto_arc, cross_track_dist, endpoint_dist)


def components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def bfs_depths(edges, sources):
    """Map each node reachable from ``sources`` via directed ``edges`` to its minimum hop count."""
    depths, frontier = {}, set(sources)
    while frontier:
        depths |= dict.fromkeys(frontier, max(depths.values(), default=-1) + 1)
        frontier = {dst for src, dst in edges if src in frontier} - set(depths)
    return depths


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_costs[j] + (source_char != target_char)
            costs.append(min(costs[-1] + 1, prev_costs[j + 1] + 1, substitution_cost))
    return costs[-1]
