"""Geometry on a spherical Earth. Coordinates are in degrees."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    asinh,
    atan2,
    cos,
    degrees,
    floor,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    tan,
    try_divide,
    when,
)

from skyledger.functions.common import ColumnOrName, as_column, is_finite

# The mean Earth radius, and the international nautical and statute miles, in kilometres.
EARTH_RADIUS_KM = 6371.0088
KM_PER_NM = 1.852
KM_PER_MILE = 1.609344

EARTH_RADIUS_NM = EARTH_RADIUS_KM / KM_PER_NM

# Maximum plausible distance travelled = position error + top speed * elapsed time.
POSITION_ERROR_NM = 1.0
TOP_SPEED_KNOTS = 1000.0

# Upper bound on reception range, well beyond the radio horizon.
RANGE_DEGREES = 5

Coordinate = ColumnOrName | float


class Receiver(NamedTuple):
    """Location of the receiver antenna."""

    lat: float
    lon: float

    @property
    def nm_per_degree(self) -> tuple[int, int]:
        """Rounded nautical miles per degree of longitude and of latitude near the receiver."""
        return max(1, round(60 * math.cos(math.radians(self.lat)))), 60

    def could_hear(self, lat: ColumnOrName, lon: ColumnOrName) -> Column:
        """Check that a position is plausible: within `RANGE_DEGREES` of the receiver per axis."""
        lat_in_range = as_column(lat).between(
            self.lat - RANGE_DEGREES, self.lat + RANGE_DEGREES
        )
        lon_in_range = as_column(lon).between(
            self.lon - RANGE_DEGREES, self.lon + RANGE_DEGREES
        )
        return lat_in_range & lon_in_range

    def to_plane(self, lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column]:
        """Project a position to approximate nautical miles east and north of the receiver."""
        lon_scale, lat_scale = self.nm_per_degree
        return (as_column(lon) - self.lon) * lon_scale, (
            as_column(lat) - self.lat
        ) * lat_scale

    def from_plane(self, x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
        """Convert a point projected by `to_plane` back to latitude and longitude."""
        lon_scale, lat_scale = self.nm_per_degree
        return as_column(y) / lat_scale + self.lat, as_column(x) / lon_scale + self.lon


def distance_km(
    lat1: Coordinate, lon1: Coordinate, lat2: Coordinate, lon2: Coordinate
) -> Column:
    """Return the haversine distance in kilometres; null unless all coordinates are finite."""
    phi1 = radians(as_column(lat1))
    phi2 = radians(as_column(lat2))
    dlat = phi2 - phi1
    dlon = radians(as_column(lon2)) - radians(as_column(lon1))
    haversine = sin(dlat / 2) ** 2 + cos(phi1) * cos(phi2) * sin(dlon / 2) ** 2
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return when(is_finite(dlat + dlon), asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM))


def distance_nm(
    lat1: Coordinate, lon1: Coordinate, lat2: Coordinate, lon2: Coordinate
) -> Column:
    """Return the great-circle distance in nautical miles."""
    return distance_km(lat1, lon1, lat2, lon2) / KM_PER_NM


def bearing(
    lat1: Coordinate, lon1: Coordinate, lat2: Coordinate, lon2: Coordinate
) -> Column:
    """Return the initial great-circle bearing from the first point to the second, in [0, 360)."""
    phi1 = radians(as_column(lat1))
    phi2 = radians(as_column(lat2))
    dlon = radians(as_column(lon2) - as_column(lon1))
    angle = atan2(
        sin(dlon) * cos(phi2),
        cos(phi1) * sin(phi2) - sin(phi1) * cos(phi2) * cos(dlon),
    )
    return pmod(degrees(angle), lit(360.0))


def cartesian_nm(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Return Earth-centred coordinates, which are continuous across the date line and the poles."""
    phi, lam = radians(lat), radians(lon)
    axis_distance = cos(phi) * EARTH_RADIUS_NM
    return (
        axis_distance * cos(lam),
        axis_distance * sin(lam),
        sin(phi) * EARTH_RADIUS_NM,
    )


def distance_to_segment(point: Column, start: Column, end: Column) -> Column:
    """Return the planar distance from a point to a line segment. Arguments are (x, y) structs."""
    x = point.x - start.x
    y = point.y - start.y
    dx = end.x - start.x
    dy = end.y - start.y
    fraction = try_divide(x * dx + y * dy, dx * dx + dy * dy)
    fraction = least(greatest(fraction, lit(0.0)), lit(1.0))
    return hypot(x - fraction * dx, y - fraction * dy)


def map_tile(lat: ColumnOrName, lon: ColumnOrName, zoom: int) -> tuple[Column, Column]:
    """Return the (x, y) index of the Web Mercator tile that contains a position."""
    mercator_x = (as_column(lon) + 180) / 360
    mercator_y = (1 - asinh(tan(radians(lat))) / math.pi) / 2
    return floor(mercator_x * 2**zoom).cast("int"), floor(
        mercator_y * 2**zoom
    ).cast("int")
