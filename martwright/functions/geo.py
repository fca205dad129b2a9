"""Geospatial expressions for coordinates, distances and zip codes."""

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(lat: str, lng: str) -> str:
    return f"(abs({lat}) <= 90 AND abs({lng}) <= 180)"


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Return the haversine great-circle distance: exactly 0 for identical points, null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    )
    # For antipodal points, floating-point error can push the sum just above 1, where asin returns NaN.
    return f"(2 * {EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2))"


def pad_zip_prefix(prefix: str) -> str:
    """Left-pad a zip prefix to five digits, restoring leading zeros dropped by spreadsheets."""
    return f"if(length({prefix}) < 5, lpad({prefix}, 5, '0'), {prefix})"
