"""Tests for the reading, feed and log line parsers. The malformed lines are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillwork.functions.text import words
from rillwork.operators.parsing import (
    MalformedInputError,
    parse_feed,
    parse_log,
    parse_readings,
    require_well_formed,
)
from tests.support import frame

READING_CASES = {
    "1,a,6": ("ok", 1, "a", 6),
    "+01,,-6": ("ok", 1, "", -6),
    "1, A ,6,more,": ("ok", 1, " A ", 6),
    f"{-(2**63)},a,{2**63 - 1}": ("ok", -(2**63), "a", 2**63 - 1),
    None: ("null_payload", None, None, None),
    **dict.fromkeys(
        ["", ",,,", "1,a", "1,a,", "1,a,,,"], ("too_few_fields", None, None, None)
    ),
    **dict.fromkeys(
        ["x,a,6", ",a,6", f"{2**63},a,6", '"1",a,x'], ("bad_user", None, None, None)
    ),
    **dict.fromkeys(
        ["1,a,5.7", "1,a, 6", "1,a,6\r", "1,a,6\n", "1,a,,6"],
        ("bad_intensity", None, None, None),
    ),
}
FEED_CASES = {
    "1000,007": ("ok", 1000, "007", 7),
    "-1,+3,more": ("ok", -1, "+3", 3),
    f"5,{2**31}": ("bad_value", 5, str(2**31), None),
    "5,,1": ("bad_value", 5, "", None),
    "5.0,1": ("bad_time", None, None, None),
    **dict.fromkeys(["", "5", "5,", "x,,"], ("too_few_fields", None, None, None)),
}
LOG_CASES = {
    "1 Up and more": ("ok", 1, "Up"),
    "1  b": ("ok", 1, ""),
    "1 a\tb ": ("ok", 1, "a\tb"),
    **dict.fromkeys(
        ["", "123", "123 ", "123   ", "1\tb"], ("too_few_fields", None, None)
    ),
    **dict.fromkeys([" 1 b", "b 1", f"{2**63} b"], ("bad_number", None, None)),
}


def parsed(spark, parser, lines):
    rows = parser(
        frame(spark, "line string", [(line,) for line in lines]), "line"
    ).collect()
    return {row[0]: tuple(row[1:]) for row in rows}


@pytest.mark.parametrize(
    ("parser", "expected"),
    [(parse_readings, READING_CASES), (parse_feed, FEED_CASES), (parse_log, LOG_CASES)],
)
def test_parsers_return_expected_status_and_fields(spark, parser, expected):
    assert parsed(spark, parser, expected) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(lines=st.sets(st.text("19,,+- x", max_size=9), min_size=60, max_size=200))
def test_reading_status_matches_python_reference(spark, lines):
    def get_expected_status(line):
        fields = line.rstrip(",").split(",")
        if len(fields) < 3:
            return "too_few_fields"
        errors = (
            error
            for error, i in [("bad_user", 0), ("bad_intensity", 2)]
            if not re.fullmatch(r"[+-]?\d+", fields[i])
        )
        return next(errors, "ok")

    actual = {
        line: fields[0] for line, fields in parsed(spark, parse_readings, lines).items()
    }
    assert actual == {line: get_expected_status(line) for line in lines}


def test_strict_validation_reports_first_malformed_row(spark):
    df = frame(
        spark, "place int, payload string", [(3, "x"), (1, "1,a,6"), (2, "1,a,5.7")]
    )
    with pytest.raises(MalformedInputError, match="place=2, status='bad_intensity'"):
        require_well_formed(parse_readings(df), ["place"])


def test_words_extracts_ascii_tokens_after_unicode_lowercasing(spark):
    text_df = frame(spark, "text string", [("¡Ubicación, Kelvin_7 İz!",)])
    assert text_df.select(words("text")).first()[0] == [
        "ubicaci",
        "n",
        "kelvin_7",
        "i",
        "z",
    ]
