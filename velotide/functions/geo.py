"""Great-circle distance as a native Column expression.

The distance follows the spherical law of cosines with the nautical-mile
constants used by the bike-share statistics pages, so results match that
definition rather than a haversine with a 6371 km radius:

  identical points              -> exactly 0
  c = sin a1 sin a2 + cos a1 cos a2 cos(b1 - b2)    (angles in radians)
  c clamped to [-1, 1]
  miles = degrees(acos c) * 60 * 1.1515
  km    = miles * 1.609344,  nautical miles = miles * 0.8684

Coordinates are stored as 32-bit floats; they are widened to 64 bits before
any arithmetic.  A NULL coordinate gives NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Unit factors applied to statute miles: 'K' kilometres, 'N' nautical miles.
# Any other code (lower case and NULL included) means statute miles.
KM_PER_MILE = 1.609344
NM_PER_MILE = 0.8684
# A degree of arc has 60 nautical miles of 1.1515 statute miles each.
NAUTICAL_MILES_PER_DEGREE = 60.0
MILES_PER_NAUTICAL_MILE = 1.1515

DEFAULT_POINT = (48.731243, 2.171251)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else (x if isinstance(x, Column) else F.lit(x))


def _rad(x: Column) -> Column:
    return F.lit(math.pi) * x / F.lit(180.0)


def distance_miles(lat1, lon1, lat2, lon2) -> Column:
    """Statute miles between two points given in degrees."""
    a1, b1 = _c(lat1).cast("double"), _c(lon1).cast("double")
    a2, b2 = _c(lat2).cast("double"), _c(lon2).cast("double")
    cos_c = (F.sin(_rad(a1)) * F.sin(_rad(a2))
             + F.cos(_rad(a1)) * F.cos(_rad(a2)) * F.cos(_rad(b1 - b2)))
    # Clamp with CASE rather than least/greatest: those skip NULLs and would
    # turn a missing coordinate into a distance.
    # NaN passes through first: Spark orders NaN above every number, so
    # `NaN > 1` is true and would otherwise clamp a NaN input to 0 km.
    clamped = (F.when(F.isnan(cos_c), cos_c).when(cos_c > 1.0, F.lit(1.0))
               .when(cos_c < -1.0, F.lit(-1.0)).otherwise(cos_c))
    miles = F.acos(clamped) * F.lit(180.0) / F.lit(math.pi)
    miles = miles * F.lit(NAUTICAL_MILES_PER_DEGREE) * F.lit(MILES_PER_NAUTICAL_MILE)
    return F.when((a1 == a2) & (b1 == b2), F.lit(0.0)).otherwise(miles)


def unit_factor(units) -> Column:
    """Factor from statute miles to the unit code ('K', 'N', anything else)."""
    u = _c(units)
    return (F.when(u == F.lit("K"), F.lit(KM_PER_MILE))
            .when(u == F.lit("N"), F.lit(NM_PER_MILE))
            .otherwise(F.lit(1.0)))


def distance(lat1, lon1, lat2, lon2, units="K") -> Column:
    """Distance in the unit code's unit; `units` is a literal code or a Column."""
    u = F.lit(units) if isinstance(units, str) or units is None else units
    return distance_miles(lat1, lon1, lat2, lon2) * unit_factor(u)


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    return distance_miles(lat1, lon1, lat2, lon2) * F.lit(KM_PER_MILE)


def trip_km() -> Column:
    """Straight-line km of a trip row; NULL while the trip is open."""
    return distance_km("start_lat", "start_lon", "end_lat", "end_lon")


# Cosine of the central angle, written over the argument names of the SQL
# function below.
_COS_SQL = ("sin(pi() * lat1 / 180.0D) * sin(pi() * lat2 / 180.0D) + "
            "cos(pi() * lat1 / 180.0D) * cos(pi() * lat2 / 180.0D) * "
            "cos(pi() * (lon1 - lon2) / 180.0D)")

# SQL-callable distance: the same definition as `distance`, for SQL text over
# any table.  {name} is the function name, {cos} the expression above.
DISTANCE_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
    lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE, units STRING)
RETURNS DOUBLE
RETURN CASE
    WHEN lat1 = lat2 AND lon1 = lon2 THEN 0.0D
    ELSE acos(CASE WHEN isnan({cos}) THEN ({cos})
                   WHEN ({cos}) > 1.0D THEN 1.0D
                   WHEN ({cos}) < -1.0D THEN -1.0D
                   ELSE ({cos}) END) * 180.0D / pi() * 60.0D * 1.1515D
         * CASE WHEN units = 'K' THEN 1.609344D WHEN units = 'N' THEN 0.8684D ELSE 1.0D END
END
"""


def register_distance_function(spark: SparkSession, name: str = "calculate_distance") -> str:
    """Register `name(lat1, lon1, lat2, lon2, units)` as a SQL function.

    It is a SQL-bodied function, so Catalyst inlines it and it runs inside
    whole-stage codegen like any built-in expression (no Python involved).
    """
    spark.sql(DISTANCE_FUNCTION_SQL.format(name=name, cos=_COS_SQL))
    return name


def grid_cell(coord, cells_per_degree: int = 100) -> Column:
    """Index of the grid cell holding a coordinate (0.01 degree cells by default)."""
    return F.floor(_c(coord).cast("double") * F.lit(float(cells_per_degree))).cast("int")
