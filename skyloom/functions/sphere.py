"""Spherical geometry. Angles are in degrees; a vector is a struct of `x`, `y` and `z`."""

import math

from skyloom.functions.sql import round_half_away_from_zero, struct

AXES = ("x", "y", "z")
ARCSEC_PER_DEGREE = 3600

# A mean of unit vectors with a norm below this has no well-defined direction.
MIN_MEAN_NORM = 1e-12
# If 1 + cos(offset) is below this, the point is treated as the antipode, which has no projection.
ANTIPODE_MARGIN = 1e-12


def valid_ra(ra: str) -> str:
    return f"({ra} >= 0 and {ra} < 360)"


def valid_dec(dec: str) -> str:
    return f"({dec} >= -90 and {dec} <= 90)"


def is_valid_position(ra: str, dec: str) -> str:
    """Check whether both coordinates are in range; never true if either is null."""
    return f"({valid_ra(ra)} and {valid_dec(dec)})"


def wrap_longitude(ra: str) -> str:
    """Wrap a longitude into [0, 360)."""
    return f"pmod({ra}, 360)"


def ra_from_hours(hours: str, minutes: str, seconds: str) -> str:
    """Convert sexagesimal right ascension to degrees, rounded to 6 decimal places."""
    return round_half_away_from_zero(
        f"15 * ({hours} + {minutes} / 60d + {seconds} / 3600d)", 6
    )


def dec_from_degrees(is_south: str, degrees: str, minutes: str, seconds: str) -> str:
    """Convert sexagesimal declination to degrees, rounded to 6 decimal places.

    The sign is passed separately because `-00` loses its sign when parsed as a number.
    """
    abs_degrees = f"(abs({degrees}) + {minutes} / 60d + {seconds} / 3600d)"
    return round_half_away_from_zero(f"if({is_south}, -1, 1) * {abs_degrees}", 6)


def unit_vector(ra: str, dec: str) -> str:
    """Convert a position to a unit vector. `x` and `y` are null if either coordinate is null."""
    return struct(
        x=f"cos(radians({dec})) * cos(radians({ra}))",
        y=f"cos(radians({dec})) * sin(radians({ra}))",
        z=f"sin(radians({dec}))",
    )


def norm(v: str) -> str:
    return _euclidean_norm(f"{v}.{axis}" for axis in AXES)


def euclidean_distance(u: str, v: str) -> str:
    """Return the Euclidean distance between two vectors (the chord length on the unit sphere)."""
    return _euclidean_norm(f"{u}.{axis} - {v}.{axis}" for axis in AXES)


def angular_separation(u: str, v: str) -> str:
    """Return the great-circle angle between unit vectors; numerically stable, exactly 0 if equal."""
    sum_norm = _euclidean_norm(f"{u}.{axis} + {v}.{axis}" for axis in AXES)
    return f"degrees(2 * atan2({euclidean_distance(u, v)}, {sum_norm}))"


def angle_to_chord(degrees: float) -> float:
    """Convert an angle to its chord length on the unit sphere."""
    return 2 * math.sin(math.radians(min(degrees, 180)) / 2)


def chord_to_angle(chord_length: str) -> str:
    """Convert a chord length on the unit sphere to the angle it subtends."""
    return f"degrees(2 * asin(least({chord_length} / 2, 1)))"


def cone_chord_threshold(radius: str) -> str:
    """Return the chord threshold for a cone search; for an all-sky cone it exceeds every chord."""
    return f"if({radius} < 180, 2 * sin(radians({radius}) / 2), 3)"


def mean_vector(v: str, where: str = "true") -> str:
    """Aggregate: return the mean vector over the rows that match `where`."""
    return struct(**{axis: f"avg({v}.{axis}) filter (where {where})" for axis in AXES})


def normalize(v: str, length: str) -> str:
    """Divide `v` by its `length`; return null if the length is below `MIN_MEAN_NORM`."""
    normalized = struct(**{axis: f"{v}.{axis} / {length}" for axis in AXES})
    return f"if({length} >= {MIN_MEAN_NORM}, {normalized}, null)"


def ra_from_vector(v: str) -> str:
    return wrap_longitude(f"degrees(atan2({v}.y, {v}.x)) + 360")


def dec_from_vector(v: str) -> str:
    return f"degrees(atan2({v}.z, hypot({v}.x, {v}.y)))"


def project_stereographic(
    ra: str, dec: str, centre_ra: str, centre_dec: str
) -> tuple[str, str]:
    """Return stereographic coordinates about a centre: x increases with RA and y to the north."""
    a = f"radians({ra} - {centre_ra})"
    d = f"radians({dec})"
    d0 = f"radians({centre_dec})"
    denominator = f"(1 + sin({d0}) * sin({d}) + cos({d0}) * cos({d}) * cos({a}))"
    scale = (
        f"if({denominator} >= {ANTIPODE_MARGIN}, try_divide(2, {denominator}), null)"
    )
    return (
        f"{scale} * cos({d}) * sin({a})",
        f"{scale} * (cos({d0}) * sin({d}) - sin({d0}) * cos({d}) * cos({a}))",
    )


def _euclidean_norm(components) -> str:
    return (
        "sqrt(" + " + ".join(f"pow({component}, 2)" for component in components) + ")"
    )
