"""Brute-force DuckDB reference queries for :mod:`milepost.plans.airports`."""

from milepost.plans.inputs_sql import (
    connected_components,
    haversine_miles,
    has_valid_coordinates,
)


def _sites_cte(name: str, rows: str = "true") -> str:
    """Build a CTE of each site's latest position, if valid, with WGS-84 ECEF ``xyz`` in metres."""
    return f"""{name} AS (
    SELECT apt_id, lon, lat,
        6378137 / sqrt(1 - 6.69437999014132e-3 * pow(sin(radians(lat)), 2)) AS normal,
        [normal * cos(radians(lat)) * cos(radians(lon)),
            normal * cos(radians(lat)) * sin(radians(lon)),
            normal * (1 - 6.69437999014132e-3) * sin(radians(lat))] AS xyz
    FROM airport_sites WHERE apt_id IS NOT NULL AND {rows}
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY apt_id) AND {has_valid_coordinates()})"""


def _nearby_pairs_sql(left: str, right: str) -> str:
    return f"""
    SELECT a.apt_id, b.apt_id AS other_apt_id,
        2 * 6371008.8 * asin(least(1, list_distance(a.xyz, b.xyz) / 2 / 6371008.8)) / 1852 AS nm
    FROM {left} a JOIN {right} b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
    WHERE a.apt_id <> b.apt_id AND nm < 3"""


_SITE_LIST_CTES = ", ".join(
    _sites_cte(name, f"list_name = '{name}'") for name in ("list1", "list2")
)

LATEST_AIRPORT_SITES = """
SELECT apt_id, load_seq, list_name, lat, lon, count(*) OVER w AS versions
FROM airport_sites WHERE apt_id IS NOT NULL
WINDOW w AS (PARTITION BY apt_id) QUALIFY load_seq = max(load_seq) OVER w"""

CLOSE_AIRPORT_REPORT = f"""WITH {_sites_cte("sites")}
SELECT apt_id, count(*) AS neighbor_count,
    list({{'apt_id': other_apt_id, 'nm': nm}} ORDER BY other_apt_id) AS neighbors
FROM ({_nearby_pairs_sql("sites", "sites")}) GROUP BY apt_id"""

AIRPORT_LIST_MATCH = f"WITH {_SITE_LIST_CTES} {_nearby_pairs_sql('list1', 'list2')}"

AIRPORT_PAIRS_GREAT_CIRCLE = f"""WITH {_sites_cte("sites")}
SELECT a.apt_id, b.apt_id AS other_apt_id, {haversine_miles("a", "b")} AS miles
FROM sites a JOIN sites b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
WHERE a.apt_id <> b.apt_id AND miles < 3 * 1.15078"""

NEAREST_AIRPORT_SITE = f"""WITH {_SITE_LIST_CTES}
SELECT a.apt_id, b.apt_id AS nearest_apt_id,
    CASE WHEN b.apt_id IS NOT NULL THEN {haversine_miles("a", "b")} END AS miles
FROM list1 a LEFT JOIN list2 b ON a.apt_id <> b.apt_id
QUALIFY row_number() OVER (PARTITION BY a.apt_id ORDER BY miles::DECIMAL(18, 9), b.apt_id) = 1"""

AIRPORT_SITE_CLUSTERS = f"""WITH RECURSIVE {_sites_cte("sites")},
{connected_components("SELECT apt_id FROM sites", _nearby_pairs_sql("sites", "sites"))}
SELECT node AS apt_id, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size
FROM components"""
