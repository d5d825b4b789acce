"""Brute-force reference implementations used to verify the Spark code."""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction


def geohash(lat: float, lng: float, precision: int = 4) -> str | None:
    """Encode a coordinate as a geohash by repeated bisection, using exact arithmetic."""
    if not (-90 <= lat < 90 and math.isfinite(lng)):
        return None
    remainders = [(Fraction(lng) + 180) % 360 / 360, (Fraction(lat) + 90) / 180]
    bits = ""
    for step in range(5 * precision):
        bit, remainders[step % 2] = divmod(remainders[step % 2] * 2, 1)
        bits += str(bit)
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    return "".join(
        alphabet[int(bits[start : start + 5], 2)] for start in range(0, len(bits), 5)
    )


def distance_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = point_a, point_b
    lat_term = math.sin(math.radians(lat_b - lat_a) / 2) ** 2
    lng_term = math.sin(math.radians(lng_b - lng_a) / 2) ** 2
    haversine = (
        lat_term
        + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b)) * lng_term
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def components(nodes: Iterable[int], edges: Iterable[tuple[int, int]]) -> list[tuple]:
    """Return each node with the minimum node ID and size of its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]
