r"""Split tab-separated lines into fields.

A double-quoted field may contain tabs and escapes quotes as ``\"``. ``from_csv`` cannot parse lines
from files with different schemas: it needs a fixed field count and does not report the actual one.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers prevent backtracking and stack growth on very long fields.
_QUOTED_FIELD = r'"(?:[^"\\]++|\\"|\\)*+"'
_QUOTED_ENDING_IN_BACKSLASH = r'"(?:[^"\\]++|\\"(?!\t)|\\)*+"'
_UNQUOTED_FIELD = r"[^\t]*+"
_FIELD = rf"({_QUOTED_FIELD}|{_QUOTED_ENDING_IN_BACKSLASH}|{_UNQUOTED_FIELD})\t"


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving quotes and empty fields, including trailing ones."""
    quote_aware_fields = regexp_extract_all(concat(line, lit("\t")), lit(_FIELD), 1)
    return when(contains(line, lit('"')), quote_aware_fields).otherwise(
        split(line, "\t")
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted ``split_fields`` field and unescape its inner quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('\\"'), lit('"'))).otherwise(field)
