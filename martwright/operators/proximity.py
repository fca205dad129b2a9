"""Spatial distance join, implemented as an equi-join on grid cells.

The grid uses 3D Cartesian cells rather than latitude/longitude squares, so the poles and the antimeridian
need no special handling. Chord distance never exceeds great-circle distance, so no pair is missed.
"""

from pyspark.sql import DataFrame

from martwright.functions.geo import EARTH_RADIUS_KM, distance_km
from martwright.operators.joins import lookup

_CELL_COLUMNS = ["_cell_x", "_cell_y", "_cell_z"]


def join_within_distance(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point (``lat``, ``lng``) to every site (``site_lat``, ``site_lng``) at most ``radius_km`` away.

    Deduplicate ``sites`` by location first: each site is replicated to its own cell and the 26 adjacent cells.
    """
    point_cells = points.selectExpr(
        "*",
        *(
            f"{cell} AS {axis}"
            for axis, cell in zip(
                _CELL_COLUMNS, _grid_cell_exprs("lat", "lng", radius_km)
            )
        ),
    )
    for axis, cell in zip(
        _CELL_COLUMNS, _grid_cell_exprs("site_lat", "site_lng", radius_km)
    ):
        sites = sites.selectExpr(
            "*", f"explode(sequence({cell} - 1, {cell} + 1)) AS {axis}"
        )
    # Even a small points table can produce many pairs in a dense area, so repartition it across all cores.
    repartitioned_df = point_cells.repartition(
        points.sparkSession.sparkContext.defaultParallelism, *points.columns
    )
    return (
        lookup(
            repartitioned_df,
            sites,
            _CELL_COLUMNS,
            "inner",
            spread_by=points.columns,
            like=point_cells,
        )
        .drop(*_CELL_COLUMNS)
        .selectExpr(
            "*", f"{distance_km('lat', 'lng', 'site_lat', 'site_lng')} AS distance_km"
        )
        .filter(f"distance_km <= {radius_km}")
    )


def _grid_cell_exprs(lat: str, lng: str, cell_size_km: float) -> list[str]:
    unit_vector = (
        f"cos(radians({lat})) * cos(radians({lng}))",
        f"cos(radians({lat})) * sin(radians({lng}))",
        f"sin(radians({lat}))",
    )
    return [
        f"floor({component} * {EARTH_RADIUS_KM} / {cell_size_km})"
        for component in unit_vector
    ]
