"""Assign points to regions with point-in-polygon tests.

Uses planar ray casting (eastward ray, even-odd rule), so a rectangle includes its west and south
edges but not its east and north edges. Regions may overlap or leave gaps, and malformed rings
match no points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import is_valid_position
from milepost.functions.text import DECIMAL, is_full_match
from milepost.operators.skew import lookup_join
from milepost.operators.statistics import count_by_case

_TILE_KEY = ("tile_x", "tile_y")


def _tile_index(degrees: Column) -> Column:
    """Return a coordinate's one-degree tile index, clamped to [-181, 181] for invalid input."""
    return F.floor(F.greatest(F.least(degrees, F.lit(181.0)), F.lit(-181.0)))


def _parse_rings(regions: DataFrame) -> DataFrame:
    """Parse ``lon,lat;lon,lat;...`` polygons, keeping only well-formed, closed rings."""
    vertex_pattern = rf"\s*{DECIMAL}\s*,\s*{DECIMAL}\s*"

    def parse_vertex(text: Column) -> Column:
        x, y = (
            F.substring_index(text, ",", side).try_cast("double") for side in (1, -1)
        )
        return F.when(
            is_full_match(text, vertex_pattern), F.struct(x.alias("x"), y.alias("y"))
        )

    ring = F.transform(F.split("polygon", ";"), parse_vertex)
    return regions.select("region_code", ring.alias("ring")).where(
        "forall(ring, corner -> corner IS NOT NULL) AND ring[0] = element_at(ring, -1)"
    )


def _build_tile_lookup(regions: DataFrame) -> DataFrame:
    """Index regions by the tiles that their bounding boxes overlap.

    Each entry keeps only the non-horizontal edges in the tile's latitude band.
    """
    tiled = _parse_rings(regions)
    for axis in "xy":
        tile_range = F.sequence(
            _tile_index(F.array_min(f"ring.{axis}")),
            _tile_index(F.array_max(f"ring.{axis}")),
        )
        tiled = tiled.withColumn(f"tile_{axis}", F.explode(tile_range))
    edges = F.expr(
        "transform(slice(ring, 2, size(ring)), (b, i) -> struct(ring[i] AS a, b AS b))"
    )

    def intersects_band(edge: Column) -> Column:
        latitudes = edge["a"]["y"], edge["b"]["y"]
        in_band = F.col("tile_y").between(
            _tile_index(F.least(*latitudes)), _tile_index(F.greatest(*latitudes))
        )
        return in_band & (latitudes[0] != latitudes[1])

    outline = F.struct("region_code", F.filter(edges, intersects_band).alias("edges"))
    return tiled.groupBy(*_TILE_KEY).agg(F.collect_list(outline).alias("outlines"))


def with_regions(
    points: DataFrame, regions: DataFrame, lon: str = "lon", lat: str = "lat"
) -> DataFrame:
    """Add ``regions``, the codes of the polygons containing each point. Supports streaming."""
    region_codes = F.expr(
        f"""filter(outlines, outline -> aggregate(outline.edges, false, (inside, e) ->
                inside <> ((e.a.y > {lat}) <> (e.b.y > {lat})
                    AND {lon} < e.a.x + ({lat} - e.a.y) * (e.b.x - e.a.x) / (e.b.y - e.a.y))
            )).region_code"""
    )
    tiled = points.withColumns(
        {"tile_x": _tile_index(F.col(lon)), "tile_y": _tile_index(F.col(lat))}
    )
    return lookup_join(tiled, _build_tile_lookup(regions), _TILE_KEY, "left").select(
        *points.columns, F.coalesce(region_codes, F.array()).alias("regions")
    )


def assign_regions(
    points: DataFrame, regions: DataFrame, lon: str = "lon", lat: str = "lat"
) -> DataFrame:
    """Return one row per point and containing region, with its ``region_code``."""
    points_with_regions = with_regions(points, regions, lon, lat)
    # With a plain explode, Spark would infer a filter that evaluates the regions a second time.
    exploded = points_with_regions.select(
        *points.columns, F.explode_outer("regions").alias("region_code")
    )
    return exploded.where("region_code IS NOT NULL")


def coverage_audit(observations: DataFrame, regions: DataFrame) -> DataFrame:
    """Count the alerts delivered for each listed region by their actual location.

    An alert is in its own region, in another region, in no region, or has no valid position.
    """
    has_valid_position = is_valid_position(F.col("lon"), F.col("lat")).eqNullSafe(True)
    category = (
        F.when(~has_valid_position, "no_position")
        .when(F.array_contains("regions", F.col("region_code")), "in_own")
        .when(F.size("regions") > 0, "in_other")
        .otherwise("in_none")
    )
    categories = ("no_position", "in_own", "in_other", "in_none")
    counts = count_by_case(
        with_regions(observations, regions), "region_code", category, categories
    )
    return regions.select("region_code").join(counts, "region_code", "left").fillna(0)
