"""DuckDB SQL equivalents of the plans in :mod:`milepost.plans.waybills`."""

from milepost.plans.inputs_sql import MOVEMENTS, summary_stats, waybills
from milepost.schemas.waybills import FLAGGED_STATES

_LEG_KEY = "railroad, orig_splc_or_rule260, dest_splc_or_rule260"
_TOTALS = f"""
SELECT {_LEG_KEY}, count(*) AS freq, median(miles) AS wb_median_miles,
    sum(expanded_tons)::BIGINT AS total_tons
FROM movements WHERE railroad IS NOT NULL GROUP BY ALL"""

_AMBIGUOUS_JUNCTION_CONDITIONS = {
    f"intrchng_{i}_rule_260": f"intrchng_{i}_rule_260 = 'PTL' AND junc_state_{i} = 'SK'"
    for i in range(1, 8)
}

WAYBILL_LOAD = f"WITH {MOVEMENTS} SELECT * FROM cleaned"

WAYBILL_LOAD_REJECTS = f"""WITH {waybills()}
SELECT file_path, line_no, strlen(line)::INT AS record_bytes, fault[1] AS reason,
    fault[2] AS field_name
FROM waybill_records WHERE fault IS NOT NULL"""

WAYBILL_TSV_EXPORT = f"""WITH {waybills()}
SELECT file_path, line_no, array_to_string(v, chr(9)) AS tsv_line
FROM cut WHERE strlen(line) >= 900 AND len(string_split(tsv_line, chr(9))) = 238"""

WAYBILL_KEY_FIELDS = f"WITH {waybills(key_fields_only=True)} SELECT * FROM filed"

CARRIER_REMAP_AUDIT = f"""WITH {waybills()}
SELECT column_name, old_code, new_code, count(*) AS rows_changed
FROM (SELECT COLUMNS('_alpha$') FROM filed) UNPIVOT (old_code FOR column_name IN (COLUMNS(*)))
    JOIN (VALUES ('CPUS', 'CPRS'), ('CNUS', 'CN'), ('KCSM', 'KCS')) AS rules(old_code, new_code)
    USING (old_code)
GROUP BY ALL"""

JUNCTION_OVERRIDE = f"""WITH {waybills()}
SELECT file_path, line_no,
    {", ".join(f"if({condition}, 'NPTL', {name}) AS {name}" for name, condition in _AMBIGUOUS_JUNCTION_CONDITIONS.items())},
    {" + ".join(f"if({condition}, 1, 0)" for condition in _AMBIGUOUS_JUNCTION_CONDITIONS.values())} AS junctions_changed
FROM filed"""

WAYBILL_MOVEMENTS = (
    f"WITH {MOVEMENTS} SELECT * EXCLUDE (tofc_service_code) FROM movements"
)

LEG_TOTALS = f"WITH {MOVEMENTS} {_TOTALS}"

INTERMODAL_LEG_TOTALS = f"""WITH {MOVEMENTS}
SELECT {_LEG_KEY}, count(*) AS freq, median(miles) AS wb_median_miles,
    sum(expanded_carloads)::BIGINT AS total_carloads
FROM movements WHERE railroad IS NOT NULL AND tofc_service_code IS NOT NULL GROUP BY ALL"""

CARRIER_INTERCHANGE_VOLUMES = f"""WITH {MOVEMENTS}
SELECT a.dest_splc_or_rule260 AS junction, a.railroad AS from_railroad, b.railroad AS to_railroad,
    count(*) AS handovers, sum(a.expanded_carloads)::BIGINT AS carloads,
    sum(a.expanded_tons)::BIGINT AS tons
FROM movements a JOIN movements b USING (file_path, line_no)
WHERE b.movement_no = a.movement_no + 1 AND a.railroad <> b.railroad GROUP BY ALL"""

MONTHLY_COMMODITY_TRAFFIC = f"""WITH {waybills()}
SELECT CASE WHEN regexp_full_match(waybill_date, '[0-9]{{8}}') AND waybill_date[5:] <> '0000'
        THEN date_trunc('month', try_strptime(waybill_date, '%m%d%Y'))::DATE END AS month_start,
    left(stcc_without_haz_codes, 2) AS commodity_group, count(*) AS waybills,
    sum(expanded_carloads)::BIGINT AS carloads, sum(expanded_tons)::BIGINT AS tons,
    sum(expanded_total_revenue)::BIGINT AS revenue
FROM filed GROUP BY ALL"""

STATE_THROUGH_TONNAGE = f"""WITH {waybills()},
flags AS (
    SELECT upper(name[:-6]) AS state, flag = 1 AS touches, orig_state, term_state, expanded_tons
    FROM filed UNPIVOT (flag FOR name IN (COLUMNS('^(..|other_state)_flag$'))))
SELECT state, count(*) FILTER (touches) AS waybills,
    sum(if(touches, expanded_tons, 0))::BIGINT AS tons,
    sum(if(touches AND orig_state <> state AND term_state <> state, expanded_tons, 0))::BIGINT
        AS through_tons
FROM unnest({[state.upper() for state in FLAGGED_STATES]}) AS every(state)
    LEFT JOIN flags USING (state)
GROUP BY state"""

WAYBILL_FLOW_CHECK = f"""WITH {MOVEMENTS}, totals AS ({_TOTALS}),
known AS (
    SELECT {_LEG_KEY}, true AS listed, min(flow_dist_miles) FILTER (flow_dist_miles > 0) AS routed
    FROM waybill_legs GROUP BY ALL)
SELECT railroad,
    CASE WHEN listed IS NULL THEN 'new_leg' WHEN routed IS NULL THEN 'no_flow'
        WHEN wb_median_miles <> 0 AND abs(wb_median_miles - routed) > 15 THEN 'mismatch'
        ELSE 'ok' END AS status,
    count(*) AS legs, sum(freq)::BIGINT AS freq, sum(total_tons)::BIGINT AS tons
FROM totals LEFT JOIN known USING ({_LEG_KEY}) GROUP BY ALL"""

FREIGHT_RATE_STATISTICS = f"""WITH {waybills()}
SELECT commodity_group, {summary_stats("rate")}
FROM (
    SELECT unnest([stcc_without_haz_codes[:2], 'ALL']) AS commodity_group,
        100::DOUBLE * freight_revenue / (billed_weight_in_tons * total_distance) AS rate
    FROM filed WHERE freight_revenue > 0 AND billed_weight_in_tons > 0 AND total_distance > 0)
GROUP BY commodity_group"""
