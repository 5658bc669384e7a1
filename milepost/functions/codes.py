"""Alert feed categories and their mappings to codes and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert type names from the feed. Each name's code is its 1-based position.
ALERT_TYPES = (
    "ACCIDENT",
    "JAM",
    "WEATHERHAZARD",
    "HAZARD",
    "MISC",
    "CONSTRUCTION",
    "ROAD_CLOSED",
)
ACCIDENT, JAM, WEATHERHAZARD, HAZARD = 1, 2, 3, 4

# Alert subtype names from the feed, encoded the same way.
ALERT_SUBTYPES = (
    "ACCIDENT_MINOR",
    "ACCIDENT_MAJOR",
    "JAM_MODERATE_TRAFFIC",
    "JAM_HEAVY_TRAFFIC",
    "JAM_STAND_STILL_TRAFFIC",
    "JAM_LIGHT_TRAFFIC",
    "HAZARD_ON_ROAD",
    "HAZARD_ON_SHOULDER",
    "HAZARD_WEATHER",
    "HAZARD_ON_ROAD_OBJECT",
    "HAZARD_ON_ROAD_POT_HOLE",
    "HAZARD_ON_ROAD_ROAD_KILL",
    "HAZARD_ON_SHOULDER_CAR_STOPPED",
    "HAZARD_ON_SHOULDER_ANIMALS",
    "HAZARD_ON_SHOULDER_MISSING_SIGN",
    "HAZARD_WEATHER_FOG",
    "HAZARD_WEATHER_HAIL",
    "HAZARD_WEATHER_HEAVY_RAIN",
    "HAZARD_WEATHER_HEAVY_SNOW",
    "HAZARD_WEATHER_FLOOD",
    "HAZARD_WEATHER_MONSOON",
    "HAZARD_WEATHER_TORNADO",
    "HAZARD_WEATHER_HEAT_WAVE",
    "HAZARD_WEATHER_HURRICANE",
    "HAZARD_WEATHER_FREEZING_RAIN",
    "HAZARD_ON_ROAD_LANE_CLOSED",
    "HAZARD_ON_ROAD_OIL",
    "HAZARD_ON_ROAD_ICE",
    "HAZARD_ON_ROAD_CONSTRUCTION",
    "HAZARD_ON_ROAD_CAR_STOPPED",
    "ROAD_CLOSED_HAZARD",
    "ROAD_CLOSED_CONSTRUCTION",
    "ROAD_CLOSED_EVENT",
)

# Default subtypes for a safety study.
SAFETY_SUBTYPES = ("ACCIDENT_MINOR", "ACCIDENT_MAJOR", "HAZARD_ON_SHOULDER_CAR_STOPPED")

# Labels for the feed's road type codes.
ROAD_LABELS = {
    1: "Streets",
    2: "Primary Street",
    3: "Freeways",
    4: "Ramps",
    5: "Trails",
    6: "Primary",
    7: "Secondary",
    8: "4x4 Trails",
    9: "Walkway",
    10: "Pedestrian",
    11: "Exit",
    14: "4x4 Trails",
    15: "Ferry Crossing",
    16: "Stairway",
    17: "Private Road",
    18: "Railroads",
    19: "Runway/Taxiway",
    20: "Parking Lot Road",
    21: "Service Road",
}


def _encode_category(name: Column, categories: Sequence[str]) -> Column:
    position = F.array_position(F.lit(list(categories)), F.upper(name))
    return F.coalesce(position, F.lit(0)).cast("int")


def type_code(name: Column) -> Column:
    """Return the code for a type name (case-insensitive), or 0 if unknown, empty or null."""
    return _encode_category(name, ALERT_TYPES)


def subtype_code(name: Column) -> Column:
    """Return the code for a subtype name (case-insensitive), or 0 if unknown, empty or null."""
    return _encode_category(name, ALERT_SUBTYPES)


def road_label(road_type: Column) -> Column:
    """Return the label for a road type: ``N/A`` for null input, null for an unknown code."""
    labels = F.map_from_arrays(
        F.lit(list(ROAD_LABELS)), F.lit(list(ROAD_LABELS.values()))
    )
    return F.when(road_type.isNull(), "N/A").otherwise(
        F.try_element_at(labels, road_type)
    )
