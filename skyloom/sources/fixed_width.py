"""Parse fixed-width lines into typed columns. Supports batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from skyloom.functions import text
from skyloom.functions.sql import literal

_NUMBER_PATTERNS = {
    "int": text.UNSIGNED,
    "bigint": text.UNSIGNED,
    "double": text.DECIMAL,
}


@dataclass(frozen=True)
class Field:
    """A fixed-width field at positions `first` to `last` (1-based, inclusive).

    Blank or missing values parse as null. Numeric fields must be well formed, and non-blank if
    `required`. Validation is skipped for lines matching the SQL condition `unless`.
    """

    name: str
    first: int
    last: int
    type: str = "string"
    required: bool = False
    unless: str = "false"
    keep_indent: bool = False

    @property
    def characters(self) -> str:
        return f"substring(line, {self.first}, {self.last - self.first + 1})"

    @property
    def value(self) -> str:
        return f"try_cast({text.trim_to_null(self.characters, self.keep_indent)} as {self.type})"

    @property
    def pattern(self) -> str:
        number_pattern = (
            f"(?:{_NUMBER_PATTERNS[self.type]}){'' if self.required else '?'}"
        )
        return f"{text.SPACE}*+{number_pattern}{text.SPACE}*+"


def parse_fixed_width_fields(lines_df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Add a column per field of `line`, plus `problem` naming the first invalid numeric field."""
    field_exprs = (f"{field.value} as {field.name}" for field in layout)
    numeric_fields = [field for field in layout if field.type in _NUMBER_PATTERNS]
    return lines_df.selectExpr(
        "*",
        *field_exprs,
        f"concat('bad number in ', {_find_first_invalid_field(numeric_fields)}) as problem",
    )


def _find_first_invalid_field(numeric_fields: Sequence[Field]) -> str:
    """Build a SQL expression for the name of the first invalid numeric field, or null if none.

    Fields are concatenated as `name=text;`, and a single regex consumes them up to the first
    invalid one. One regex per field would make the generated code too large for the JVM to compile.
    """
    group_exprs = []
    for skip_condition, fields in groupby(
        numeric_fields, key=lambda field: field.unless
    ):
        concat_args = ", ".join(
            f"'{field.name}=', {field.characters}, ';'" for field in fields
        )
        group_exprs.append(f"if({skip_condition}, '', concat({concat_args}))")
    valid_prefix = "".join(
        rf"(?:{field.name}={field.pattern};(?=\w|\z))?+" for field in numeric_fields
    )
    pattern = literal(rf"\A{valid_prefix}(\w+)")
    return f"get(regexp_extract_all(concat({', '.join(group_exprs)}), {pattern}, 1), 0)"
