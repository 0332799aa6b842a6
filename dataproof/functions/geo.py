"""Geospatial expressions for latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_EARTH_RADIUS_M = 6_371_008.8


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are in range. Null and NaN are invalid."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres, which stays accurate for nearby points."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # For antipodal points, floating-point error can push the value past 1, where asin is undefined.
    return (
        2
        * MEAN_EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
