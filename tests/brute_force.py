"""Naive reference implementations of geometry and graph algorithms for checking Spark results."""

import math

from milepost.functions.geo import METRES_PER_NM


def vincenty_nm(lon1, lat1, lon2, lat2) -> float:
    """Return the WGS-84 geodesic distance in nautical miles (Vincenty's inverse formula, 1975)."""
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    u1, u2 = (math.atan((1 - f) * math.tan(math.radians(lat))) for lat in (lat1, lat2))
    sin1 = math.sin(u1)
    cos1 = math.cos(u1)
    sin2 = math.sin(u2)
    cos2 = math.cos(u2)
    lam = delta = math.radians(lon2 - lon1)
    for _ in range(20):
        sin_s = math.hypot(
            cos2 * math.sin(lam), cos1 * sin2 - sin1 * cos2 * math.cos(lam)
        )
        if sin_s == 0:
            return 0.0
        cos_s = sin1 * sin2 + cos1 * cos2 * math.cos(lam)
        sigma = math.atan2(sin_s, cos_s)
        sin_a = cos1 * cos2 * math.sin(lam) / sin_s
        cos2_a = 1 - sin_a**2
        cos_m = cos_s - 2 * sin1 * sin2 / cos2_a if cos2_a else 0.0
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        series = sigma + c * sin_s * (cos_m + c * cos_s * (2 * cos_m**2 - 1))
        lam = delta + (1 - c) * f * sin_a * series
    u = cos2_a * (a**2 - b**2) / b**2
    coef_a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    coef_b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    inner = cos_s * (2 * cos_m**2 - 1) - coef_b / 6 * cos_m * (4 * sin_s**2 - 3) * (
        4 * cos_m**2 - 3
    )
    return (
        b
        * coef_a
        * (sigma - coef_b * sin_s * (cos_m + coef_b / 4 * inner))
        / METRES_PER_NM
    )


def haversine_nm(lon1, lat1, lon2, lat2) -> float:
    sin_dlat, sin_dlon = (
        math.sin(math.radians(delta) / 2) for delta in (lat2 - lat1, lon2 - lon1)
    )
    cos_product = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    return (
        2
        * 3440.2769
        * math.asin(min(1.0, math.sqrt(sin_dlat**2 + cos_product * sin_dlon**2)))
    )


def groups(nodes, edges) -> set[frozenset]:
    """Return the connected components of the graph."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def groups_by_label(node_labels) -> set[frozenset]:
    members = {}
    for node, label in node_labels:
        members.setdefault(label, set()).add(node)
    return set(map(frozenset, members.values()))


def shortest_distances(origin, edges) -> dict:
    """Return shortest distances to all reachable nodes over undirected ``(a, b, miles)`` edges."""
    distances, changed = {origin: 0.0}, True
    while changed:
        changed = False
        for a, b, miles in edges:
            for start, end in ((a, b), (b, a)):
                if start in distances and distances[start] + miles < distances.get(
                    end, math.inf
                ):
                    distances[end], changed = distances[start] + miles, True
    return distances
