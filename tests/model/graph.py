"""Find connected components using breadth-first search."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np

from tests.model.book import Row, boxes


def connected_components(nodes: Iterable, get_neighbours: Callable) -> list[list]:
    """Return the connected components, each starting with its earliest node in input order."""
    visited, components = set(), []
    for node in nodes:
        if node not in visited:
            visited.add(node)
            components.append([node])
            for member in components[-1]:
                unvisited = set(get_neighbours(member)) - visited
                visited |= unvisited
                components[-1].extend(unvisited)
    return components


def find_adjacent_pairs(areas: Sequence[Row]) -> list[tuple[Row, Row]]:
    envelopes = boxes(areas)
    return [
        (area, areas[j])
        for i, area in enumerate(areas)
        for j in np.flatnonzero(envelopes.meets(area.box))
        if i < j and area.shape.touches(areas[j].shape)
    ]


def find_adjacent_groups(areas: Sequence[Row]) -> list[list[Row]]:
    adjacency = {area: [] for area in areas}
    for a, b in find_adjacent_pairs(areas):
        adjacency[a].append(b)
        adjacency[b].append(a)
    return connected_components(areas, adjacency.get)
