"""Column expressions shared by the jobs. All are built-in Spark functions,
so they run inside whole-stage code generation; no Python UDFs."""

from adledger.functions.fields import field, field_count, split_fields
from adledger.functions.integers import integer_or_null, is_integer_text, lenient_integer
from adledger.functions.lines import charge_line, search_line
from adledger.functions.tags import parse_tags
from adledger.functions.time import floor_div, within_horizon

__all__ = [
    "charge_line",
    "field",
    "field_count",
    "floor_div",
    "integer_or_null",
    "is_integer_text",
    "lenient_integer",
    "parse_tags",
    "search_line",
    "split_fields",
    "within_horizon",
]
