"""Check column expressions against reference definitions. The malformed strings are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from tests.made_up import NOVEMBER, OCTOBER, make_ad_hit, make_hit
from touchtrail.functions.channels import channel_fault, channel_or_null
from touchtrail.functions.text import BLANKS, is_blank, parse_integer, trim_blanks
from touchtrail.functions.times import (
    month_start,
    parse_midnight_ms,
    utc_day,
    utc_month,
)
from touchtrail.sources.hits import HIT_SCHEMA
from touchtrail.study import Study

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def texts(alphabet):
    return st.lists(st.text(alphabet, max_size=6), min_size=100, max_size=200)


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@few_large_examples
@given(values=texts("a! \t\n\0\x1f\x7f Р\U0001f600"))
def test_trim_removes_only_control_characters_and_spaces(spark, values):
    text = col("value")
    actual = evaluate(spark, struct(trim_blanks(text), is_blank(text)), values)
    assert actual == [
        (value.strip(BLANKS), not value.strip(BLANKS)) for value in values
    ]


@few_large_examples
@given(values=texts("0059+-. e\n\x7f５"))
def test_parse_integer_is_strict_and_never_raises(spark, values):
    values = [*values, str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 30 + "7.9"]

    def parse(text):
        match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text.strip(BLANKS))
        return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None

    assert evaluate(spark, parse_integer("value"), values) == list(map(parse, values))


def test_derives_channel_or_missing_channel_reason(spark):
    cases = [
        (make_hit("a", 0, " mail / crm\t"), "mail / crm", None),
        (make_hit("a", 0, " "), None, "no_source_medium"),
        (make_hit("a", 0, src="seizmik"), "seizmik_channel", None),
        (make_hit("a", 0, src="GA"), None, "unknown_platform"),
        (make_hit("a", 0, src=None), None, "no_platform"),
        (
            make_ad_hit("a", 0, "p1", "0", utm_medium="video"),
            "view:net / video:p1",
            None,
        ),
        (
            make_ad_hit("a", 0, " p1 ", None, utm_source=None),
            "click:null / null: p1",
            None,
        ),
        (make_ad_hit("a", 0, None), None, "no_ad_profile"),
    ]
    hits = spark.createDataFrame([row for row, _, _ in cases], HIT_SCHEMA)
    actual = hits.select(channel_or_null(), channel_fault()).collect()
    assert actual == [(channel, reason) for _, channel, reason in cases]


def test_days_and_months_are_utc(spark):
    day_and_month = struct(utc_day("value"), utc_month("value"))
    assert evaluate(spark, day_and_month, [-1, OCTOBER, NOVEMBER - 1], "bigint") == [
        (date(1969, 12, 31), "1969-12"),
        (date(2019, 10, 1), "2019-10"),
        (date(2019, 10, 31), "2019-10"),
    ]


def test_parses_only_valid_dates_in_exact_format(spark):
    days = [
        "2019-10-01",
        "2019-02-29",
        "2019-10-1",
        "2019-10-01\n",
        "0999-01-01",
        "2019-10-01T00",
    ]
    assert (
        evaluate(spark, parse_midnight_ms(col("value")), days) == [OCTOBER] + [None] * 5
    )


def test_study_months_span_year_boundary():
    study = Study(date(2019, 11, 15), date(2020, 1, 1), date(2020, 1, 2))
    assert study.months == [date(2019, 11, 1), date(2019, 12, 1), date(2020, 1, 1)]
    assert month_start(study.start, -1) == date(2019, 12, 1)


@pytest.mark.parametrize(
    "fault", [{"finish": date(2019, 10, 1)}, {"lookback_start": None}, {"goals": (-1,)}]
)
def test_study_rejects_invalid_parameters(fault):
    with pytest.raises(ValueError, match="a study needs"):
        Study(**fault)
