"""Distributed CSV parsing from numbered lines, without sending a whole file through one task.

Whether a line starts a record depends on whether the preceding lines left a quoted field open.
Each line is therefore evaluated for both start states: outside quotes and inside quotes. A block
of lines aggregates to the same two outcomes, so each block's actual start state can be resolved
from the block summaries alone. The last summary also shows whether the file ends inside quotes,
so an unclosed quote is detected before any lines are concatenated.
"""

from pyspark.sql import DataFrame

from skyloom.functions import text
from skyloom.functions.sql import literal, named
from skyloom.operators.ordered import BLOCK_ROWS, concat_ordered

_BOM = "\N{BYTE ORDER MARK}"

# A quote opens a field only at its start and is escaped by doubling; elsewhere it is a literal.
# Possessive quantifiers prevent a stack overflow when matching long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_ENDS_INSIDE_QUOTES = rf'(?:{_CLOSED_FIELD},)*+"{_INSIDE_QUOTES}'
_QUOTED_FIELD = rf'(?s)"({_INSIDE_QUOTES})"?(.*)'
_FIELD_AFTER_COMMA = rf',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'


def parse_csv_records(lines: DataFrame, lines_per_block: int = BLOCK_ROWS) -> DataFrame:
    """Parse each delivery's file into one row per record, with its starting `line_no`.

    `record_no` is 0 for the header. Empty fields are null in the `fields` array.
    Empty lines between records and a byte order mark are skipped. A closed quoted field is
    returned in full, however many lines it spans. A record with an unclosed quote at the end of
    the file has null `fields`, and its continuation lines are dropped before aggregation.
    """
    block_key = ["delivery_id", "block"]
    lines = lines.selectExpr(
        "delivery_id",
        "line_no",
        f"line_no div {lines_per_block} as block",
        f"if(line_no = 1 and startswith(line, '{_BOM}'), substring(line, 2), line) as line",
    ).selectExpr(
        "*",
        r"line in ('', '\r') as is_empty",
        f"""contains(line, '"') and {text.matches("line", _ENDS_INSIDE_QUOTES)} as ends_open_0""",
        f"""not contains(line, '"')
            or {text.matches("""concat('"', line)""", _ENDS_INSIDE_QUOTES)} as ends_open_1""",
    )
    block_window = "partition by delivery_id, block order by line_no"
    lines = _propagate_quote_state(lines, block_window).selectExpr(
        "*",
        *(
            f"""count_if(not starts_open_{start_state} and not is_empty)
                over ({block_window} rows unbounded preceding) as records_{start_state}"""
            for start_state in (0, 1)
        ),
    )
    lines = (
        lines.join(_compute_block_start_states(lines), block_key)
        .selectExpr("*", "if(entered_open, starts_open_1, starts_open_0) as continues")
        .where("continues or not is_empty")
    )
    record_no = "records_before + if(entered_open, records_1, records_0) - 1"
    record_lines = lines.selectExpr(
        "delivery_id",
        f"{record_no} as record_no",
        f"{record_no} <=> unclosed_record as is_unclosed",
        "line_no",
        "line",
        "continues",
    ).where("not (is_unclosed and continues)")
    record = (
        rf"regexp_replace({concat_ordered('line', '\n', ['line_no'])}, r'\r\z', '')"
    )
    fields = (
        f"regexp_extract_all(concat(',', {record}), {literal(_FIELD_AFTER_COMMA)}, 1)"
    )
    fields = f"transform({fields}, raw -> {_unquote_field('raw')})"
    return record_lines.groupBy("delivery_id", "record_no").agg(
        *named(
            line_no="min(line_no)", fields=f"if(bool_or(is_unclosed), null, {fields})"
        )
    )


def _unquote_field(raw: str) -> str:
    content, suffix = (
        f"regexp_extract({raw}, {literal(_QUOTED_FIELD)}, {n})" for n in (1, 2)
    )
    unquoted = f"""concat(replace({content}, '""', '"'), {suffix})"""
    return f"""nullif(if(startswith({raw}, '"'), {unquoted}, {raw}), '')"""


def _propagate_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Flag rows that start inside quotes, given a window that starts outside (0) or inside (1).

    Each row preserves the quote state, toggles it or resets it to a fixed value. A row's start
    state is therefore the last reset value, flipped once for each toggle since.
    """
    over_preceding = f"over ({window} rows between unbounded preceding and 1 preceding)"
    return (
        transitions.selectExpr(
            "*",
            f"count_if(ends_open_0 and not ends_open_1) {over_preceding} % 2 = 1 as flipped",
        )
        .selectExpr(
            "*",
            f"""last(if(ends_open_0 = ends_open_1, ends_open_0 != flipped, null), true)
                {over_preceding} as settled""",
        )
        .selectExpr(
            "* except (flipped, settled)",
            "coalesce(settled, false) != flipped as starts_open_0",
            "coalesce(settled, true) != flipped as starts_open_1",
        )
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes and how many records precede it.

    `unclosed_record` is the number of the file's last record if it ends inside quotes, else null.
    """
    aggregations = {}
    for start_state in (0, 1):
        ends_open = f"if(starts_open_{start_state}, ends_open_1, ends_open_0)"
        aggregations[f"ends_open_{start_state}"] = f"max_by({ends_open}, line_no)"
        aggregations[f"records_{start_state}"] = f"max(records_{start_state})"
    file_window = "partition by delivery_id order by block"
    blocks = lines.groupBy("delivery_id", "block").agg(*named(**aggregations))
    n_records = "if(starts_open_0, records_1, records_0)"
    over_preceding = (
        f"over ({file_window} rows between unbounded preceding and 1 preceding)"
    )
    over_file = "over (partition by delivery_id)"
    ends_open = (
        f"max_by(if(starts_open_0, ends_open_1, ends_open_0), block) {over_file}"
    )
    return _propagate_quote_state(blocks, file_window).selectExpr(
        "delivery_id",
        "block",
        "starts_open_0 as entered_open",
        f"coalesce(sum({n_records}) {over_preceding}, 0) as records_before",
        f"if({ends_open}, sum({n_records}) {over_file} - 1, null) as unclosed_record",
    )
