"""Conversions between WGS84 degrees and UTM metres, as column expressions.

Uses Krueger's series as given in Karney, "Transverse Mercator with an accuracy of a few nanometers", J. Geodesy 85
(2011). The error is under 0.1 micrometres inside a zone and under 0.01 mm up to 30 degrees from its central meridian.
Arguments are SQL expressions, so every row may have its own coordinate reference system (CRS).
"""

import math

from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, regexp_extract, when

from hazegrid.functions.formulas import with_formulas

WGS84 = 4326

# WGS84 ellipsoid and UTM projection parameters.
_SEMI_MAJOR_AXIS = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_SCALE = 0.9996
_FALSE_EASTING = 500_000
_SOUTHERN_FALSE_NORTHING = 10_000_000

_THIRD_FLATTENING = _FLATTENING / (2 - _FLATTENING)
_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))
_RADIUS = (
    _SCALE
    * _SEMI_MAJOR_AXIS
    / (1 + _THIRD_FLATTENING)
    * (1 + _THIRD_FLATTENING**2 / 4 + _THIRD_FLATTENING**4 / 64)
)

METRES_PER_DEGREE = math.radians(_SEMI_MAJOR_AXIS)  # along the equator


def _sine_series(*rows: tuple[float, ...]) -> list[float]:
    """Return the coefficients of P, lowest degree first, such that sin(2z) P(cos 2z) is the sum of c[j] sin(2jz).

    Row j lists the coefficients of n^j, n^(j+1) and so on in c[j]. This form needs only one sine and one cosine.
    """
    terms = [
        sum(coeff * _THIRD_FLATTENING**power for power, coeff in enumerate(row, j)) / j
        for j, row in enumerate(rows, 1)
    ]
    return Chebyshev([0, *terms]).deriv().convert(kind=Polynomial).coef.tolist()


_SPHERE_TO_PLANE = _sine_series(
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630),
    (61 / 240, -103 / 140, 15061 / 26880),
    (49561 / 161280, -179 / 168),
)
_PLANE_TO_SPHERE = _sine_series(
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360, 81 / 512),
    (-1 / 48, -1 / 15, 437 / 1440, -46 / 105),
    (-17 / 480, 37 / 840, 209 / 4480),
    (-4397 / 161280, 11 / 504),
)
_CONFORMAL_TO_GEODETIC = _sine_series(
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (56 / 15, -136 / 35, -1262 / 105),
    (4279 / 630, -332 / 35),
    (4174 / 315,),
)


def utm_epsg(lon: Column, lat: Column) -> Column:
    """Return the EPSG code of the UTM zone containing a point. Longitude 180 belongs to zone 60."""
    zone = floor((when(lon >= 180, 179.0).otherwise(lon) + 180) / 6) + 1
    return (when(lat >= 0, 32600).otherwise(32700) + zone).cast("int")


def epsg_code(crs: Column) -> Column:
    """Extract the numeric code from a CRS string such as 'EPSG:32643'; null for any other format."""
    return regexp_extract(crs, r"^EPSG:([0-9]+)\z", 1).try_cast("int")


def is_supported(epsg: str) -> Column:
    """Check whether the CRS is supported: WGS84 or one of its UTM zones."""
    return expr(f"coalesce({epsg} = {WGS84} OR {_is_utm(epsg)}, false)")


def from_degrees(
    points: DataFrame, lon: str, lat: str, epsg: str, into: tuple[str, str] = ("x", "y")
) -> DataFrame:
    """Add each point's coordinates in the CRS `epsg`; null if the CRS is unsupported."""
    series_steps, xi, eta = _complex_series(_SPHERE_TO_PLANE)
    steps = {
        "_lambda": f"radians({lon} - {_central_meridian(epsg)})",
        "_sin_phi": f"if({_is_utm(epsg)}, sin(radians({lat})), NULL)",
        "_tau": f"sinh(atanh(_sin_phi) - {_ECCENTRICITY}D * atanh({_ECCENTRICITY}D * _sin_phi))",
        "_xi": "atan2(_tau, cos(_lambda))",
        "_eta": "asinh(sin(_lambda) / hypot(_tau, cos(_lambda)))",
        **series_steps,
    }
    return with_formulas(
        points,
        steps,
        {
            into[
                0
            ]: f"if({epsg} = {WGS84}, {lon}, {_FALSE_EASTING}D + {_RADIUS}D * ({eta}))",
            into[
                1
            ]: f"if({epsg} = {WGS84}, {lat}, {_false_northing(epsg)} + {_RADIUS}D * ({xi}))",
        },
    )


def to_degrees(
    points: DataFrame, x: str, y: str, epsg: str, into: tuple[str, str] = ("lon", "lat")
) -> DataFrame:
    """Add the WGS84 longitude and latitude of points given in the CRS `epsg`; null if the CRS is unsupported."""
    series_steps, xi, eta = _complex_series(_PLANE_TO_SPHERE)
    steps = {
        "_xi": f"if({_is_utm(epsg)}, ({y} - {_false_northing(epsg)}) * {1 / _RADIUS}D, NULL)",
        "_eta": f"({x} - {_FALSE_EASTING}D) * {1 / _RADIUS}D",
        **series_steps,
        "_sphere_xi": xi,
        "_sinh_eta": f"sinh({eta})",
        "_chi": "atan2(sin(_sphere_xi), hypot(_sinh_eta, cos(_sphere_xi)))",
    }
    polynomial = f"{_CONFORMAL_TO_GEODETIC[-1]}D"
    for coefficient in reversed(_CONFORMAL_TO_GEODETIC[:-1]):
        polynomial = f"{coefficient}D + cos(2D * _chi) * ({polynomial})"
    return with_formulas(
        points,
        steps,
        {
            into[
                0
            ]: f"if({epsg} = {WGS84}, {x}, {_central_meridian(epsg)} + degrees(atan2(_sinh_eta, cos(_sphere_xi))))",
            into[
                1
            ]: f"if({epsg} = {WGS84}, {y}, degrees(_chi + sin(2D * _chi) * ({polynomial})))",
        },
    )


def reproject(
    points: DataFrame, x: str, y: str, epsg: str, to_epsg: str, into: tuple[str, str]
) -> DataFrame:
    """Reproject points between any two supported CRSs. Points already in `to_epsg` pass through unchanged."""
    same_crs = f"{epsg} = {to_epsg}"
    wgs84_df = to_degrees(
        points, x, y, f"if({same_crs}, {WGS84}, {epsg})", into=("_lon", "_lat")
    )
    return from_degrees(
        wgs84_df, "_lon", "_lat", f"if({same_crs}, {WGS84}, {to_epsg})", into
    ).drop("_lon", "_lat")


def _is_utm(epsg: str) -> str:
    return f"({epsg} BETWEEN 32601 AND 32660 OR {epsg} BETWEEN 32701 AND 32760)"


def _central_meridian(epsg: str) -> str:
    return f"(double({epsg} % 100) * 6D - 183D)"


def _false_northing(epsg: str) -> str:
    return f"if({epsg} > 32700, {_SOUTHERN_FALSE_NORTHING}D, 0D)"


def _complex_series(cubic_coefficients: list[float]) -> tuple[dict[str, str], str, str]:
    """Build SQL for z + sin(2z) P(cos 2z), where z = `_xi` + i `_eta`, as (steps, real part, imaginary part)."""
    p0, p1, p2, p3 = (f"{coefficient}D" for coefficient in cubic_coefficients)
    steps = {
        "_sin": "sin(2D * _xi)",
        "_cos": "cos(2D * _xi)",
        "_sinh": "sinh(2D * _eta)",
        "_cosh": "cosh(2D * _eta)",
        "_a": "_cos * _cosh",
        "_b": "-_sin * _sinh",
        "_re": f"{p0} + {p1} * _a + {p2} * (_a * _a - _b * _b) + {p3} * _a * (_a * _a - 3D * _b * _b)",
        "_im": f"_b * ({p1} + 2D * {p2} * _a + {p3} * (3D * _a * _a - _b * _b))",
    }
    return (
        steps,
        "_xi + _re * _sin * _cosh - _im * _cos * _sinh",
        "_eta + _re * _cos * _sinh + _im * _sin * _cosh",
    )
