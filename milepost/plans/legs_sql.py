"""DuckDB SQL queries that produce the same results as :mod:`milepost.plans.legs`."""

from milepost.plans.inputs_sql import MOVEMENTS, connected_components

_LEG_KEY = "railroad, orig_splc_or_rule260, dest_splc_or_rule260"
_COLUMNS = f"{_LEG_KEY}, freq, wb_median_miles, flow_dist_miles"
_DISTANCE_ERROR = "abs(flow_dist_miles - wb_median_miles)"


def _leg_status_cte(mismatch_condition: str = f"{_DISTANCE_ERROR} > 15") -> str:
    return f"""judged AS (
    SELECT *, CASE WHEN coalesce(flow_dist_miles, 0) = 0 THEN 'no_flow'
        WHEN wb_median_miles <> 0 AND {mismatch_condition} THEN 'mismatch' ELSE 'ok' END AS status
    FROM waybill_legs)"""


def _status_aggregates(status: str) -> str:
    leg_count = f"count(*) FILTER (status = '{status}')"
    total_freq = f"coalesce(sum(j.freq) FILTER (status = '{status}'), 0)::BIGINT"
    return f"""{leg_count} AS {status}_legs,
    coalesce(100 * {leg_count} / nullif(count(status), 0), 0) AS {status}_legs_pct,
    {total_freq} AS {status}_freq,
    coalesce(100 * {total_freq} / nullif(sum(j.freq), 0), 0) AS {status}_freq_pct"""


_TRACK = f"""
complete(railroad, origin, destination, miles) AS (
    SELECT {_LEG_KEY}, flow_dist_miles FROM waybill_legs
    WHERE railroad || orig_splc_or_rule260 || dest_splc_or_rule260 IS NOT NULL),
two_way AS (
    SELECT * FROM complete UNION SELECT railroad, destination, origin, miles FROM complete)"""

SELECTED_RAILROAD_LEGS = f"SELECT {_COLUMNS} FROM waybill_legs WHERE railroad = 'CSXT'"

FLOW_QUALITY_REPORT = f"""WITH {_leg_status_cte()}
SELECT roster_position, railroad, count(status) AS legs, coalesce(sum(j.freq), 0)::BIGINT AS freq,
    {_status_aggregates("no_flow")}, {_status_aggregates("mismatch")}
FROM rail_roster LEFT JOIN judged j USING (railroad) GROUP BY roster_position, railroad"""

FLAGGED_LEGS = f"""WITH {_leg_status_cte()}
SELECT roster_position, judged.* FROM judged JOIN rail_roster USING (railroad)
WHERE status <> 'ok'"""

FLAGGED_LEGS_PERCENT = f"""WITH {_leg_status_cte(f"100 * {_DISTANCE_ERROR} > 15 * abs(wb_median_miles)")}
SELECT *, CASE WHEN status = 'mismatch'
    THEN 100 * (flow_dist_miles - wb_median_miles) / wb_median_miles END AS diff_pct
FROM judged WHERE status <> 'ok'"""

WORST_LEGS = f"""WITH {_leg_status_cte()},
scored AS (SELECT *, coalesce(freq, 0) * if(status = 'no_flow', 1, {_DISTANCE_ERROR}) AS score FROM judged)
SELECT status,
    (row_number() OVER (PARTITION BY status ORDER BY score DESC, {_COLUMNS}))::INT AS leg_rank,
    {_COLUMNS}, score
FROM scored WHERE status <> 'ok' QUALIFY leg_rank <= 15"""

LEG_DISTANCE_FIT = f"""
SELECT railroad, count(*) AS legs, count(*) FILTER ({_DISTANCE_ERROR} > 750) AS outliers,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (SELECT *, wb_median_miles AS x, flow_dist_miles AS y FROM waybill_legs)
WHERE railroad IS NOT NULL AND x > 0 AND y > 0 GROUP BY railroad"""

_POINTS = "SELECT DISTINCT [railroad, origin] FROM two_way"
_ROUTED_EDGES = (
    "SELECT [railroad, origin], [railroad, destination] FROM two_way WHERE miles > 0"
)

RAIL_NETWORK_ISLANDS = f"""WITH RECURSIVE {_TRACK}, {connected_components(_POINTS, _ROUTED_EDGES)}
SELECT *, dense_rank() OVER (
    PARTITION BY railroad ORDER BY island_points DESC, island_id) = 1 AS is_main
FROM (
    SELECT node[1] AS railroad, node[2] AS point_code, root[2] AS island_id,
        count(*) OVER (PARTITION BY root) AS island_points
    FROM components)"""

NO_FLOW_DETOURS = f"""WITH RECURSIVE {_TRACK},
failed AS (
    SELECT DISTINCT railroad, origin, destination FROM complete WHERE coalesce(miles, 0) = 0),
best(railroad, origin, destination, miles) USING KEY (railroad, origin, destination) AS (
    SELECT DISTINCT railroad, origin, origin, 0::DOUBLE FROM failed
    UNION ALL
    SELECT b.railroad, b.origin, t.destination, min(b.miles + t.miles)
    FROM best b JOIN two_way t ON t.railroad = b.railroad AND t.origin = b.destination
        LEFT JOIN recurring.best old ON old.railroad = b.railroad AND old.origin = b.origin
            AND old.destination = t.destination
    WHERE t.miles > 0 AND b.miles + t.miles < coalesce(old.miles, 'inf') GROUP BY ALL)
SELECT railroad, origin AS orig_splc_or_rule260, destination AS dest_splc_or_rule260,
    miles AS detour_miles
FROM failed LEFT JOIN best USING (railroad, origin, destination)"""

_TRACK_NODES = "SELECT DISTINCT [railroad, a] FROM granted"
_TRACK_EDGES = "SELECT [railroad, a], [railroad, b] FROM granted"

# The empty string is a sentinel railroad with access to every link.
RAIL_NETWORK_CHECK = f"""WITH RECURSIVE {MOVEMENTS},
rights AS (
    SELECT unnest(list_distinct(['', owner] || coalesce(trackage_rights, []))), from_point, to_point
    FROM rail_links WHERE from_point <> to_point AND miles > 0),
granted(railroad, a, b) AS (FROM rights UNION SELECT #1, to_point, from_point FROM rights),
{connected_components(_TRACK_NODES, _TRACK_EDGES)},
legs AS (
    SELECT railroad, orig_splc_or_rule260 AS from_point, dest_splc_or_rule260 AS to_point,
        count(*) AS freq, sum(expanded_tons)::BIGINT AS tons
    FROM movements WHERE railroad IS NOT NULL GROUP BY ALL)
SELECT railroad, from_point, to_point,
    CASE WHEN a.root IS NULL OR b.root IS NULL THEN 'off_network'
        WHEN a.root <> b.root THEN 'track_gap'
        WHEN c.root IS NULL OR d.root IS NULL THEN 'no_access' ELSE 'missing_rights' END AS reason,
    freq, tons
FROM legs
    LEFT JOIN components a ON a.node = ['', from_point]
    LEFT JOIN components b ON b.node = ['', to_point]
    LEFT JOIN components c ON c.node = [railroad, from_point]
    LEFT JOIN components d ON d.node = [railroad, to_point]
WHERE from_point <> to_point AND (c.root = d.root) IS NOT TRUE"""

# ``open_to`` has one row per valid link and railroad with access; ``granted`` has both directions.
_TRACK_ACCESS = """
open_to AS (
    SELECT unnest(list_distinct([owner] || coalesce(trackage_rights, []))) AS railroad, *
    FROM rail_links WHERE from_point <> to_point AND miles > 0),
granted(railroad, a, b, miles, link_id) AS MATERIALIZED (
    SELECT railroad, from_point, to_point, miles, link_id FROM open_to
    UNION ALL SELECT railroad, to_point, from_point, miles, link_id FROM open_to)"""

RAILROAD_TRACK_CONNECTIVITY = f"""WITH RECURSIVE {MOVEMENTS}, {_TRACK_ACCESS},
{connected_components(_TRACK_NODES, _TRACK_EDGES)},
served AS (
    SELECT DISTINCT [railroad, unnest([orig_splc_or_rule260, dest_splc_or_rule260])] AS node
    FROM movements WHERE railroad IS NOT NULL),
pieces AS (
    SELECT root, root[1] AS railroad, count(*) AS point_count, count(served.node) AS served_count
    FROM components LEFT JOIN served USING (node) GROUP BY root),
lengths AS (
    SELECT root, count(*) AS link_count, sum(miles) AS total,
        sum(miles) FILTER (owner = railroad) AS owned
    FROM open_to JOIN components ON node = [railroad, from_point] GROUP BY root)
SELECT railroad, root[2] AS piece_id, coalesce(point_count, 0) AS points,
    coalesce(link_count, 0) AS links, coalesce(total, 0) AS miles,
    coalesce(owned, 0) AS owned_miles, coalesce(served_count, 0) AS waybill_points,
    root IS NOT NULL AND row_number() OVER (
        PARTITION BY railroad ORDER BY point_count DESC, root) = 1 AS is_main,
    carries IS NOT NULL AS in_waybills
FROM pieces JOIN lengths USING (root)
    FULL JOIN (SELECT DISTINCT node[1] AS railroad, true AS carries FROM served) USING (railroad)"""

# CTEs: waybill ``legs``, shortest-path distances to each leg's destination, and route ``steps``.
_ROUTES = f"""{MOVEMENTS}, {_TRACK_ACCESS},
legs AS MATERIALIZED (
    SELECT railroad, orig_splc_or_rule260 AS from_point, dest_splc_or_rule260 AS to_point,
        count(*) AS freq, sum(expanded_tons)::BIGINT AS tons, median(miles) AS wb_median_miles
    FROM movements WHERE railroad IS NOT NULL GROUP BY ALL),
remaining(railroad, to_point, a, rest) USING KEY (railroad, to_point, a) AS (
    SELECT DISTINCT railroad, to_point, to_point, 0::DOUBLE FROM legs
    UNION ALL
    SELECT r.railroad, r.to_point, g.b, min(r.rest + g.miles)
    FROM remaining r JOIN granted g USING (railroad, a)
        LEFT JOIN recurring.remaining old ON old.railroad = r.railroad
            AND old.to_point = r.to_point AND old.a = g.b
    WHERE r.rest + g.miles < coalesce(old.rest, 'inf') GROUP BY ALL),
onward AS MATERIALIZED (
    SELECT g.railroad, here.to_point, g.a,
        min({{'link_id': link_id, 'b': b, 'miles': miles}}) AS way
    FROM remaining here JOIN granted g USING (railroad, a)
        JOIN remaining there ON there.railroad = g.railroad AND there.to_point = here.to_point
            AND there.a = g.b
    WHERE there.rest + g.miles = here.rest GROUP BY ALL),
steps(railroad, from_point, to_point, step_no, link_id, a, miles_so_far) AS (
    SELECT railroad, from_point, to_point, 0, NULL::BIGINT, from_point, 0::DOUBLE FROM legs
    UNION ALL
    SELECT railroad, from_point, to_point, step_no + 1, way.link_id, way.b, miles_so_far + way.miles
    FROM steps JOIN onward USING (railroad, to_point, a)),
routed AS (
    SELECT legs.*, max(miles_so_far) AS flow_dist_miles
    FROM legs JOIN steps USING (railroad, from_point, to_point) GROUP BY ALL)"""

RAIL_TONNAGE_FLOW = f"""WITH RECURSIVE {_ROUTES}
SELECT 'leg' AS kind, railroad, from_point, to_point, flow_dist_miles AS miles, freq, tons,
    NULL::BIGINT AS link_id
FROM routed
UNION ALL
SELECT 'link', owner, l.from_point, l.to_point, miles, sum(freq)::BIGINT, sum(tons)::BIGINT, link_id
FROM legs JOIN steps USING (railroad, from_point, to_point) JOIN rail_links l USING (link_id)
GROUP BY ALL"""

FLOW_MAPBOOK_ROUTES = f"""WITH RECURSIVE {_ROUTES},
worst AS (
    SELECT *, row_number() OVER (
        PARTITION BY status ORDER BY score DESC, railroad, from_point, to_point)::INT AS leg_rank
    FROM (
        SELECT *, abs(flow_dist_miles - wb_median_miles) AS miles_off,
            if(flow_dist_miles = 0, 'no_flow', 'mismatch') AS status,
            freq * if(flow_dist_miles = 0, 1, miles_off) AS score
        FROM routed)
    WHERE status = 'no_flow' OR wb_median_miles <> 0 AND 100 * miles_off > 15 * abs(wb_median_miles)
    QUALIFY leg_rank <= 15)
SELECT status, leg_rank, step_no, railroad, from_point, to_point, freq, wb_median_miles,
    flow_dist_miles, score, link_id, if(step_no > 0, a, NULL) AS point_reached,
    if(step_no > 0, miles_so_far, NULL) AS miles_so_far
FROM worst JOIN steps USING (railroad, from_point, to_point)
WHERE step_no > 0 OR status = 'no_flow'"""
