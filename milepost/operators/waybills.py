"""Normalize rail waybill codes, split routes into movements and aggregate traffic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import is_full_match
from milepost.operators.legs import DESTINATION, LEG_KEY, ORIGIN, select_railroads
from milepost.operators.quantiles import describe_continuous
from milepost.schemas.waybills import (
    CARRIER_COLUMNS,
    DISTANCE_COLUMNS,
    FLAGGED_STATES,
    JUNCTION_COLUMNS,
    JUNCTION_STATE_COLUMNS,
)

# Maps each carrier alias to the canonical code used to report its traffic.
CARRIER_ALIASES = {"CPUS": "CPRS", "CNUS": "CN", "KCSM": "KCS"}

# Resolves ambiguous junction codes by mapping (code, state) to the intended code.
JUNCTION_OVERRIDES = {("PTL", "SK"): "NPTL"}


def remap_codes(
    waybills: DataFrame,
    columns: Sequence[str] = CARRIER_COLUMNS,
    mapping: Mapping[str, str] = CARRIER_ALIASES,
) -> DataFrame:
    """Replace aliases in the given columns. Other values and nulls pass through."""
    return waybills.replace(dict(mapping), subset=list(columns))


def remap_audit(
    waybills: DataFrame,
    columns: Sequence[str] = CARRIER_COLUMNS,
    mapping: Mapping[str, str] = CARRIER_ALIASES,
) -> DataFrame:
    """Count the rows :func:`remap_codes` would change, per column and alias found in the data."""
    return (
        waybills.unpivot([], list(columns), "column_name", "old_code")
        .where(F.col("old_code").isin(list(mapping)))
        .groupBy("column_name", "old_code", F.col("old_code").alias("new_code"))
        .agg(F.count("*").alias("rows_changed"))
        .transform(remap_codes, ["new_code"], mapping)
    )


def override_junctions(
    waybills: DataFrame, overrides: Mapping[tuple[str, str], str] = JUNCTION_OVERRIDES
) -> DataFrame:
    """Replace junction codes matched by code and state, and add a ``junctions_changed`` count."""
    replacements, change_count = {}, F.lit(0)
    for junction_column, state_column in zip(JUNCTION_COLUMNS, JUNCTION_STATE_COLUMNS):
        replacements[junction_column] = F.col(junction_column)
        for (old_code, state), new_code in overrides.items():
            is_match = F.col(junction_column).eqNullSafe(old_code) & F.col(
                state_column
            ).eqNullSafe(state)
            replacements[junction_column] = F.when(is_match, new_code).otherwise(
                replacements[junction_column]
            )
            change_count += is_match.cast("int")
    return waybills.withColumns({**replacements, "junctions_changed": change_count})


def explode_movements(waybills: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode waybills into one row per movement, with ``columns`` before the movement columns.

    A movement is the part of a route handled by one railroad. A route runs from the origin
    through its junctions, up to the first null, to the destination. If it has several movements,
    the last belongs to the terminating railroad. ``next_railroad`` is the carrier of the next
    movement. An intermediate railroad may be unknown.
    """
    when_clauses = " ".join(
        f"WHEN {junction} IS NULL THEN {count}"
        for count, junction in enumerate(JUNCTION_COLUMNS)
    )
    junction_count = F.expr(f"CASE {when_clauses} ELSE {len(JUNCTION_COLUMNS)} END")

    def build_lookup_sql(
        column_names: Sequence[str], index: str, last_index: str
    ) -> str:
        """Build SQL that selects the column at the 0-based ``index``.

        If ``index`` is positive and equals ``last_index``, the last column is selected instead.
        """
        *leading_columns, last_column = column_names
        element_sql = f"get(array({', '.join(leading_columns)}), {index})"
        return (
            f"if({index} > 0 AND {index} = {last_index}, {last_column}, {element_sql})"
        )

    stop_columns = ("orig_splc", *JUNCTION_COLUMNS, "dest_splc")
    next_railroad_sql = build_lookup_sql(CARRIER_COLUMNS, "step + 1", "junctions")
    movement_exprs = {
        "movement_no": "step + 1",
        "railroad": build_lookup_sql(CARRIER_COLUMNS, "step", "junctions"),
        ORIGIN: build_lookup_sql(stop_columns, "step", "junctions + 1"),
        DESTINATION: build_lookup_sql(stop_columns, "step + 1", "junctions + 1"),
        "miles": build_lookup_sql(DISTANCE_COLUMNS, "step", "junctions"),
        "next_railroad": f"if(step < junctions, {next_railroad_sql}, NULL)",
    }
    return (
        waybills.withColumn("junctions", junction_count)
        .withColumn("step", F.expr("explode(sequence(0, junctions))"))
        .select(
            *columns, *[F.expr(sql).alias(name) for name, sql in movement_exprs.items()]
        )
    )


def leg_totals(
    waybills: DataFrame,
    measure: str = "expanded_tons",
    where: str = "",
    railroads: Sequence[str] = (),
) -> DataFrame:
    """Compute the movement count, median miles and sum of ``measure`` for each leg.

    Legs are keyed by railroad, origin and destination. The sum of ``expanded_tons`` is named
    ``total_tons``, and so on. ``where`` is a SQL predicate on waybills. An empty ``where`` or
    ``railroads`` disables that filter.
    """
    if where.strip():
        waybills = waybills.where(where)
    movements = explode_movements(waybills, F.col(measure).alias("amount")).where(
        "railroad IS NOT NULL"
    )
    # The miles field is five characters wide, so pre-aggregating on it bounds the rows per leg.
    by_distance = (
        select_railroads(movements, railroads)
        .groupBy(*LEG_KEY, "miles")
        .agg(F.count("*").alias("times"), F.sum("amount").alias("amount"))
    )
    return by_distance.groupBy(*LEG_KEY).agg(
        F.sum("times").alias("freq"),
        F.percentile("miles", 0.5, F.col("times")).alias("wb_median_miles"),
        F.sum("amount").alias(total_column_name(measure)),
    )


def total_column_name(measure: str) -> str:
    return "total_" + measure.lower().removeprefix("expanded_")


def interchange_volumes(waybills: DataFrame) -> DataFrame:
    """Aggregate interchange traffic between known railroads by junction and direction."""
    return (
        explode_movements(waybills, "expanded_carloads", "expanded_tons")
        .where("railroad <> next_railroad")
        .groupBy(
            F.col(DESTINATION).alias("junction"),
            F.col("railroad").alias("from_railroad"),
            F.col("next_railroad").alias("to_railroad"),
        )
        .agg(
            F.count("*").alias("handovers"),
            F.sum("expanded_carloads").alias("carloads"),
            F.sum("expanded_tons").alias("tons"),
        )
    )


def monthly_commodity_traffic(waybills: DataFrame) -> DataFrame:
    """Aggregate traffic by month and two-digit commodity group. Invalid dates get a null month."""
    raw_date = F.col("waybill_date")
    iso_date = F.regexp_replace(raw_date, "(..)(..)(....)", "$3-$1-$2")
    parsed_date = F.when(
        is_full_match(raw_date, "[0-9]{4}(?!0000)[0-9]{4}"), iso_date.try_cast("date")
    )
    return waybills.groupBy(
        F.trunc(parsed_date, "month").alias("month_start"),
        F.substring("stcc_without_haz_codes", 1, 2).alias("commodity_group"),
    ).agg(
        F.count("*").alias("waybills"),
        F.sum("expanded_carloads").alias("carloads"),
        F.sum("expanded_tons").alias("tons"),
        F.sum("expanded_total_revenue").alias("revenue"),
    )


def freight_rates(waybills: DataFrame) -> DataFrame:
    """Summarize rates in cents per ton-mile for each two-digit commodity group and for ``ALL``.

    Only waybills with positive revenue, tons and miles are included, each with equal weight.
    """
    valid_waybills = waybills.where(
        "least(freight_revenue, billed_weight_in_tons, total_distance) > 0"
    )
    rates = valid_waybills.selectExpr(
        "explode(array(left(stcc_without_haz_codes, 2), 'ALL')) AS commodity_group",
        "100D * freight_revenue / (billed_weight_in_tons * total_distance) AS rate",
    )
    return describe_continuous(rates, ["commodity_group"], "rate")


def state_tonnage(waybills: DataFrame) -> DataFrame:
    """Compute the waybill count, total tons and through tons for each flagged state.

    Through traffic neither originates nor terminates in the state.
    """
    states = [state.upper() for state in FLAGGED_STATES]
    route_states_sql = ", ".join(
        f"if({state.lower()}_flag = 1, '{state}', NULL)" for state in states
    )
    is_through_traffic = F.expr("state NOT IN (orig_state, term_state)")
    totals = (
        waybills.selectExpr(
            f"explode(array({route_states_sql})) AS state",
            "orig_state",
            "term_state",
            "expanded_tons",
        )
        .where("state IS NOT NULL")
        .groupBy("state")
        .agg(
            F.count("*").alias("waybills"),
            F.sum("expanded_tons").alias("tons"),
            F.sum(F.when(is_through_traffic, F.col("expanded_tons"))).alias(
                "through_tons"
            ),
        )
    )
    all_states = waybills.sparkSession.tvf.explode(F.lit(states)).toDF("state")
    return all_states.join(totals, "state", "left").fillna(0)
