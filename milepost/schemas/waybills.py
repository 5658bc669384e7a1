"""Schema for the 900-byte fixed-width rail waybill record.

Most of its 238 fields repeat per junction, carrier, state or route endpoint. These groups are
generated from those parameters, and field offsets are derived from the widths.
"""

from milepost.schemas.fields import BIGINT, DOUBLE, INT, TEXT, Field, fields

MAX_JUNCTIONS = 7
_MAX_BRIDGE_CARRIERS = MAX_JUNCTIONS - 1

# Areas with a flag indicating that the route passes through them, in record order.
FLAGGED_STATES = tuple(
    "al ar az ca co ct de dc fl ga id il in ia ks ky la me md ma mi mn ms mo mt ne nv nh nj nm "
    "ny nc nd oh ok or pa ri sc sd tn tx ut vt va wa wv wi wy cd mx other_state".split()
)


def _numbered_names(template: str, last: int, first: int = 1) -> str:
    return " ".join(template.format(number) for number in range(first, last + 1))


def _endpoint_names(names: str, dest_prefix: str) -> str:
    return " ".join(f"orig_{name} {dest_prefix}_{name}" for name in names.split())


def _integer_fields(names: str, width: int, **field_options) -> list[Field]:
    return fields(names, INT if width < 10 else BIGINT, width=width, **field_options)


def _decimal_fields(names: str, width: int) -> list[Field]:
    return fields(names, DOUBLE, width=width)


def _text_fields(names: str, width: int, **field_options) -> list[Field]:
    return fields(names, TEXT, width=width, **field_options)


JUNCTION_COLUMNS = tuple(_numbered_names("intrchng_{}_rule_260", MAX_JUNCTIONS).split())
JUNCTION_STATE_COLUMNS = tuple(_numbered_names("junc_state_{}", MAX_JUNCTIONS).split())
CARRIER_COLUMNS = (
    "orig_rr_alpha",
    *_numbered_names("intrchng_rr_{}_alpha", _MAX_BRIDGE_CARRIERS).split(),
    "term_rr_alpha",
)
DISTANCE_COLUMNS = (
    *_numbered_names("rr_dist_{}", MAX_JUNCTIONS).split(),
    "term_rr_dist",
)


def _shipment_fields() -> list[Field]:
    return [
        *_integer_fields("serial_num waybill_num", 6, key=True),
        *_text_fields("waybill_date", 8),
        *_text_fields("acct_period", 6),
        *_integer_fields("num_carload", 4, key=True),
        *_text_fields("car_initials", 4),
        *_integer_fields("car_number", 6, key=True),
        *_text_fields("tofc_service_code", 3, required=False, key=True),
        *_integer_fields("num_tofc_units", 4, key=True),
        *_text_fields("tofc_initial", 4, required=False),
        *_integer_fields("tofc_number", 6),
        *_text_fields("stcc_w49", 7, key=True),
        *_integer_fields(
            "billed_weight actual_weight freight_revenue transit_charges misc_charges",
            9,
        ),
        *_integer_fields(
            "inter_intra_state_code transit_code all_rail_intermodal_code", 1
        ),
        *_integer_fields("type_move type_move_via_water sub_truck_for_rail", 1),
        *_integer_fields("shortline_miles", 4, key=True),
        *_integer_fields("rebill_code stratum_id subsample_code", 1),
        *_integer_fields("intermodal_equip_flag calculated_rate_flg", 1),
        *_text_fields("waybill_identifier", 25, required=False),
        *_integer_fields("reporting_rr", 3, key=True),
    ]


def _route_fields() -> list[Field]:
    """Return the origin, intermediate junction, bridge railroad and terminal fields."""
    route = _text_fields("orig_fsac", 5, key=True) + _integer_fields(
        "orig_rr", 3, key=True
    )
    for number, junction in enumerate(JUNCTION_COLUMNS, start=1):
        route += _text_fields(junction, 5, required=False, key=True)
        if number <= _MAX_BRIDGE_CARRIERS:
            route += _integer_fields(f"bridge_{number}_rr", 3, required=False)
    return (
        route
        + _integer_fields("term_rr", 3, key=True)
        + _text_fields("term_fsac", 5, key=True)
    )


def _sample_and_car_fields() -> list[Field]:
    return [
        *_integer_fields("population_count", 8),
        *_integer_fields("stratum_count", 6),
        *_integer_fields("reporting_period_len", 1),
        *_text_fields("car_owners_mark car_lessees_mark", 4, required=False),
        *_integer_fields("car_capacity", 5),
        *_integer_fields("nominal_car_capacity", 3),
        *_integer_fields("tare_wgt_of_car", 4),
        *_integer_fields("outside_length", 5),
        *_integer_fields("outside_width outside_height extreme_outside_height", 4),
        *_text_fields("type_wheel num_axles", 1),
        *_integer_fields("draft_gear", 2),
        *_integer_fields("articulated_units", 1),
        *_integer_fields("pool_code_num", 7),
        *_text_fields("aar_equip_type mech_designation", 4),
        *_text_fields("licensing_state_tofc", 2, required=False),
        *_integer_fields("max_weight_on_rail", 3),
    ]


def _traffic_fields() -> list[Field]:
    return [
        *_text_fields(_endpoint_names("splc", "dest"), 6, key=True),
        *_text_fields("stcc_without_haz_codes", 7, key=True),
        *_text_fields("orig_rr_alpha", 4, key=True),
        *_text_fields(
            _numbered_names("intrchng_rr_{}_alpha", _MAX_BRIDGE_CARRIERS),
            4,
            required=False,
            key=True,
        ),
        *_text_fields("term_rr_alpha", 4, key=True),
        *_integer_fields("junc_freq", 1),
        *_integer_fields("theoretical_exp_factor", 3),
        *_text_fields("routing_error_flag", 1),
        *_integer_fields("stb_car_type", 2),
        *_integer_fields(_numbered_names("error_code{}", 3), 2),
        *_text_fields("car_ownership", 1),
        *_text_fields("aar_tofc_unit_type", 4, required=False),
        *_text_fields("deregulation_date", 8, required=False),
        *_text_fields("deregulation_flag service_type", 1),
        *_integer_fields("expanded_carloads", 6, key=True),
        *_integer_fields("billed_weight_in_tons", 7),
        *_integer_fields("expanded_tons", 8, key=True),
        *_integer_fields("expanded_tofc_count", 6),
        *_integer_fields("expanded_total_revenue orig_rr_split_revenue", 10),
        *_integer_fields(
            _numbered_names("intrchng_rr_split_revenue_{}", _MAX_BRIDGE_CARRIERS),
            10,
            required=False,
        ),
        *_integer_fields("term_rr_split_revenue", 10),
        *_decimal_fields(" ".join(DISTANCE_COLUMNS), 5),
        *_decimal_fields("total_distance", 5),
    ]


def _geography_fields() -> list[Field]:
    return [
        *_text_fields("orig_state", 2, key=True),
        *_text_fields(" ".join(JUNCTION_STATE_COLUMNS), 2, required=False),
        *_text_fields("term_state", 2, key=True),
        *_integer_fields(_endpoint_names("bea_area", "term"), 3),
        *_integer_fields(_endpoint_names("fips", "term"), 5, key=True),
        *_integer_fields(_endpoint_names("freight_area", "term"), 2),
        *_integer_fields(_endpoint_names("freight_territory", "term"), 1),
        *_integer_fields(_endpoint_names("smsa", "term"), 4),
        *_integer_fields("orig_net3_num", 5),
        *_integer_fields(
            _numbered_names("jct_net3_num_{}", MAX_JUNCTIONS), 5, required=False
        ),
        *_integer_fields("term_net3_num", 5, required=False),
        *_integer_fields(" ".join(f"{state}_flag" for state in FLAGGED_STATES), 1),
    ]


def _classification_and_station_fields() -> list[Field]:
    station_flags = "customs_flag grain_flag auto_ramp_facility_code intermodal_flag"
    return [
        *_text_fields("international_harmonized_code", 12),
        *_text_fields("standard_industrial_classific international_sic", 4),
        *_text_fields("dominion_of_canada_code", 3),
        *_text_fields("cs_54_group_code", 2),
        *_text_fields(_endpoint_names("freight_stn_type", "dest"), 4),
        *_text_fields(_endpoint_names("freight_stn_rating_zip", "dest"), 9),
        *_text_fields(
            _endpoint_names("rate_base_splc switch_limit_splc", "dest"),
            9,
            required=False,
        ),
        *_text_fields(_endpoint_names(station_flags, "dest"), 1),
    ]


def _country_and_cost_fields() -> list[Field]:
    return [
        *_integer_fields("transborder_flag", 1),
        *_text_fields("orig_rr_country", 2),
        *_text_fields(
            _numbered_names("intrchng_rr_country_{}", _MAX_BRIDGE_CARRIERS),
            2,
            required=False,
        ),
        *_text_fields("term_rr_country", 2),
        *_integer_fields("fuel_surcharge", 9),
        *_text_fields("blank", 13, required=False),
        *_text_fields(_endpoint_names("census_region", "term"), 4, required=False),
        *_decimal_fields("exact_expansion_factor", 7),
        *_integer_fields("total_variable_cost", 8),
        *_integer_fields(_numbered_names("rr_{}_variable_cost", 3), 8),
        *_integer_fields(
            _numbered_names("rr_{}_variable_cost", MAX_JUNCTIONS + 1, first=4), 7
        ),
    ]


WAYBILL_FIELDS = (
    *_shipment_fields(),
    *_route_fields(),
    *_sample_and_car_fields(),
    *_traffic_fields(),
    *_geography_fields(),
    *_classification_and_station_fields(),
    *_country_and_cost_fields(),
)

KEY_COLUMNS = tuple(field.name for field in WAYBILL_FIELDS if field.key)
