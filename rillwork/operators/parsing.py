"""Parsers for the three line formats. They support both batch and streaming DataFrames.

Each parser keeps every row and adds typed fields and a `status`, which is `ok` or the line's first
validation error. Whitespace is not trimmed, quotes are treated as literal characters, trailing empty
fields are not counted, and fields after the last expected one are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import parse_strict_integer
from rillwork.operators.basics import with_columns_no_pushdown

OK = "ok"


class MalformedInputError(ValueError):
    """Raised when a strict job encounters a line that it cannot parse."""


def parse_readings(messages: DataFrame, text: str = "payload") -> DataFrame:
    """Parse `user,location,intensity` into `user_id`, `location` and `intensity`, which are null for malformed rows."""
    fields = _with_fields(
        messages,
        text,
        ",",
        _user=parse_strict_integer(_field(0)),
        _location=_field(1),
        _level=parse_strict_integer(_field(2)),
    )
    is_valid = F.col("_user").isNotNull() & F.col("_level").isNotNull()
    status = (
        F.when(is_valid, OK)
        .when(F.col(text).isNull(), "null_payload")
        .when(~_has_fields(text, ",", 3), "too_few_fields")
        .when(F.col("_user").isNull(), "bad_user")
        .otherwise("bad_intensity")
    )
    return fields.select(
        *messages.columns,
        status.alias("status"),
        F.when(is_valid, F.col("_user")).alias("user_id"),
        F.when(is_valid, F.col("_location")).alias("location"),
        F.when(is_valid, F.col("_level")).alias("intensity"),
    )


def parse_feed(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Parse `epoch_millis,value` into `event_ms`, the 32-bit `value_number` and its raw string `value_text`.

    If only the value is invalid, the timestamp and raw string are kept to help trace the sender.
    """
    fields = _with_fields(
        lines,
        text,
        ",",
        _time=parse_strict_integer(_field(0)),
        _text=_field(1),
        _value=parse_strict_integer(_field(1), "int"),
    )
    is_valid = F.col("_time").isNotNull() & F.col("_value").isNotNull()
    too_few_fields = ~_has_fields(text, ",", 2)
    has_event_time = is_valid | (F.col("_time").isNotNull() & ~too_few_fields)
    status = (
        F.when(is_valid, OK)
        .when(too_few_fields, "too_few_fields")
        .when(has_event_time, "bad_value")
        .otherwise("bad_time")
    )
    return fields.select(
        *lines.columns,
        status.alias("status"),
        F.when(has_event_time, F.col("_time")).alias("event_ms"),
        F.when(has_event_time, F.col("_text")).alias("value_text"),
        F.when(is_valid, F.col("_value")).alias("value_number"),
    )


def parse_log(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Parse `number word` into `log_number` and `word`, null if malformed. Consecutive spaces delimit an empty word."""
    fields = _with_fields(
        lines, text, " ", _number=parse_strict_integer(_field(0)), _word=_field(1)
    )
    has_word = F.when(F.col("_word") != "", True).otherwise(_has_fields(text, " ", 2))
    is_valid = F.col("_number").isNotNull() & has_word
    status = (
        F.when(is_valid, OK).when(has_word, "bad_number").otherwise("too_few_fields")
    )
    return fields.select(
        *lines.columns,
        status.alias("status"),
        F.when(is_valid, F.col("_number")).alias("log_number"),
        F.when(is_valid, F.col("_word")).alias("word"),
    )


def is_ok() -> Column:
    return F.col("status") == OK


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the well-formed rows of a parser's output, without `status`."""
    return parsed.where(is_ok()).drop("status")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the malformed rows of a parser's output, with the reason in `status`."""
    return parsed.where(~is_ok())


def require_well_formed(parsed: DataFrame, context_cols: Sequence[str]) -> None:
    """Raise `MalformedInputError` if a batch DataFrame has rejected rows, reporting the first by `context_cols`."""
    first_rejected = (
        rejected(parsed).select(*context_cols, "status").orderBy(*context_cols).first()
    )
    if first_rejected is not None:
        details = ", ".join(
            f"{name}={value!r}" for name, value in first_rejected.asDict().items()
        )
        raise MalformedInputError(f"malformed input: {details}")


def _with_fields(
    lines: DataFrame, text: str, separator: str, **columns: Column
) -> DataFrame:
    split = lines.withColumn("_fields", F.split(text, separator, len(columns) + 1))
    return with_columns_no_pushdown(split, **columns)


def _field(index: int) -> Column:
    return F.get("_fields", index)


def _has_fields(text: str, separator: str, count: int) -> Column:
    """Check that the line has at least `count` fields, ignoring trailing empty fields."""
    return F.col(text).rlike(
        rf"\A(?:[^{separator}]*{separator}){{{count - 1}}}{separator}*[^{separator}]"
    )
