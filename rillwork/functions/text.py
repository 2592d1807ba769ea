"""Text tokenisation and output formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillwork.functions.numbers import as_column

# A word is a sequence of ASCII letters, digits and underscores; any other character is a delimiter.
WORD_PATTERN = r"\w+"
# A path is hidden if one of its segments starts with a dot or an underscore.
HIDDEN_PATH_PATTERN = r"(?:\A|/)[._]"
# Output format for a window count: start, end and count.
WINDOW_COUNT_FORMAT = "Window: TimeWindow{start=%d, end=%d}count: %d"


def words(text: Column | str) -> Column:
    """Return the lowercased words of `text` in order, or null if `text` is null."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def is_hidden_path(path: Column | str) -> Column:
    return as_column(path).rlike(HIDDEN_PATH_PATTERN)


def format_tuple(*fields: Column | str) -> Column:
    """Format fields as `(a,b,c)`, without spaces."""
    string_fields = [
        F.coalesce(as_column(field).cast("string"), F.lit("null")) for field in fields
    ]
    return F.concat(F.lit("("), F.concat_ws(",", *string_fields), F.lit(")"))


def format_window_count(
    start_ms: Column | str, window_ms: int, count: Column | str
) -> Column:
    """Format a window's count as an output line, with the window bounds in epoch milliseconds."""
    return F.format_string(
        WINDOW_COUNT_FORMAT, start_ms, as_column(start_ms) + window_ms, count
    )
