"""SQL expression helpers for literals, structs, rounding and value selection."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for `agg` or `select` from expressions keyed by column name."""
    return [
        F.expr(f"{expression} as `{name}`") for name, expression in expressions.items()
    ]


def struct(**fields: str) -> str:
    """Build a struct with the given fields. Structs compare field by field, in this order."""
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def round_half_away_from_zero(value: str, decimals: int) -> str:
    """Scale the double, round halves away from zero and scale back.

    Spark's built-in `round(x, n)` uses the decimal representation of `x`, so it rounds 1.005 up
    even though the underlying double is below the midpoint.
    """
    return f"(round(({value}) * 1e{decimals}) / 1e{decimals})"


def coalesce_tiers(tiers: Mapping[str, Mapping[str, str]]) -> str:
    """Return the first tier with no null fields, as a struct of its `tier` name and fields."""
    cases = " ".join(
        f"when {' and '.join(f'({value}) is not null' for value in fields.values())} "
        f"then {struct(tier=literal(tier), **fields)}"
        for tier, fields in tiers.items()
    )
    return f"case {cases} end"


def min_by_with_tie_break(measure: str, tie_break: str, **fields: str) -> str:
    """Aggregate: return `fields` of the row with the lowest non-null `measure`, then `tie_break`."""
    sort_struct = struct(measure=measure, tie_break=tie_break, **fields)
    return f"(min({sort_struct}) filter (where ({measure}) is not null))"
