"""Expressions for stellar proper motion, distance, magnitude and designations."""

from skyloom.functions import sphere, text
from skyloom.functions.sql import struct

# Astrometry is measured at epoch 1991.25 and published at 2000.0.
YEARS_TO_J2000 = 8.75
MAS_PER_DEGREE = 3_600_000

# A parallax below one milliarcsecond is mostly noise, so no distance is derived from it.
MIN_PARALLAX_MAS = 1
MIN_PARALLAX_ARCSEC = 0.001

# Visual magnitudes: the naked-eye visibility limit and the plausible range for a real star.
NAKED_EYE_LIMIT = 6.5
PLAUSIBLE_MAGNITUDES = (-2, 14)


def apply_proper_motion(
    ra: str = "ra_deg",
    dec: str = "dec_deg",
    pm_ra: str = "pm_ra_mas_yr",
    pm_dec: str = "pm_de_mas_yr",
    years: float = YEARS_TO_J2000,
) -> tuple[str, str]:
    """Return RA and Dec after `years` of proper motion; both are null if either coordinate is.

    Proper motions are in mas/yr, with null treated as zero; `pm_ra` already includes cos(Dec).
    The propagation is linear, so the RA of a star exactly at a pole is arbitrary.
    """

    def offset_degrees(proper_motion: str) -> str:
        return f"coalesce({proper_motion}, 0d) * {years}d / {MAS_PER_DEGREE}"

    return (
        sphere.wrap_longitude(
            f"{ra} + {offset_degrees(pm_ra)} / cos(radians({dec})) + 360"
        ),
        f"if({ra} is null, null, {dec} + {offset_degrees(pm_dec)})",
    )


def parsecs_from_mas(parallax: str) -> str:
    return f"if({parallax} >= {MIN_PARALLAX_MAS}, try_divide(1000, {parallax}), null)"


def parsecs_from_arcsec(parallax: str) -> str:
    return f"if({parallax} >= {MIN_PARALLAX_ARCSEC}d, try_divide(1, {parallax}), null)"


def plausible_magnitude(vmag: str) -> str:
    return (
        f"({vmag} >= {PLAUSIBLE_MAGNITUDES[0]} and {vmag} <= {PLAUSIBLE_MAGNITUDES[1]})"
    )


def brightest_star(**fields: str) -> str:
    """Aggregate: return `vmag`, `hr` and `fields` of the brightest star.

    Null magnitudes sort last, and the lowest `hr` breaks ties.
    """
    return f"min({struct(unmeasured='vmag is null', vmag='vmag', hr='hr', **fields)})"


def extract_hr_number(designation: str) -> str:
    """Extract the catalogue number from a designation such as `HR 12`."""
    return text.parse_unsigned_int(f"trim({text.after_prefix(designation, 'HR ')})")


def extract_bayer_superscript(label: str) -> str:
    """Extract the component digit that ends the first word of a label such as `\u03b22 Tao`."""
    return text.extract_or_null(label, r"\A\S*([0-9])(?!\S)")


def extract_bayer_region(label: str) -> str:
    """Extract the three-character region code that starts the second word of a label."""
    return text.extract_or_null(label, r"\A\S++\s++(\w{3})")


def extract_flamsteed_parts(label: str, designation: str) -> tuple[str, str]:
    """Extract number and region from `label` (`61 Tao`), falling back to `designation` (`* 61 Tao`)."""
    pattern = r"\A([0-9]++)\s++(\w{3})"
    stripped_designation = f"replace({designation}, '* ', '')"

    def extract_group(group: int) -> str:
        candidates = (
            text.extract_or_null(source, pattern, group)
            for source in (label, stripped_designation)
        )
        return f"coalesce({', '.join(candidates)})"

    return extract_group(1), extract_group(2)
