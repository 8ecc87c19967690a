"""Tests comparing column expressions with Python's built-in parsers on generated input."""

import json
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.text import parse_json_fields, parse_json_array
from sluice.functions.times import format_utc, parse_utc, utc_day
from tests.support import create_df, rows

large_example_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

elements = st.none() | st.integers() | st.text(max_size=3) | st.lists(st.booleans())
json_texts = st.lists(elements).map(json.dumps)
# Synthetic malformed arrays: random JSON fragments, and valid arrays with trailing characters.
fragments = st.lists(
    st.sampled_from([*"[]{},:' ", '"a"', "1", "null"]), max_size=6
).map("".join)
list_texts = json_texts | fragments | st.tuples(json_texts, fragments).map("".join)
timestamps = st.datetimes(
    datetime(1000, 1, 1), datetime(9999, 1, 1), timezones=st.just(timezone.utc)
)


def parse_json_names(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    if not isinstance(value, list):
        return None
    encode_compact = json.JSONEncoder(separators=(",", ":")).encode
    return [
        item if isinstance(item, str | None) else encode_compact(item) for item in value
    ]


@large_example_settings
@given(st.lists(list_texts, min_size=40, unique=True))
def test_parse_json_array_matches_python_parser(spark, texts):
    parsed_df = create_df(spark, "text string", zip(texts)).withColumn(
        "names", parse_json_array("text")
    )
    assert rows(parsed_df) == [(text, parse_json_names(text)) for text in sorted(texts)]


@large_example_settings
@given(st.lists(timestamps, min_size=20, unique=True))
def test_timestamps_are_formatted_and_parsed_in_utc(spark, times):
    formatted_col = format_utc("time")
    result_df = create_df(spark, "time timestamp", zip(times)).select(
        formatted_col, utc_day("time"), parse_utc(F.left(formatted_col, F.lit(19)))
    )
    assert rows(result_df) == [
        (str(time.replace(tzinfo=None)), time.date(), time.replace(microsecond=0))
        for time in sorted(times)
    ]


def test_json_parsers_reject_injected_closing_bracket(spark):
    # The malformed JSON strings are synthetic test data.
    suffixes = [",null] junk", ',["0"]] junk', ',{"n":"0"}] junk', "]", ",", ""]
    records = [
        (n, f'["a"]{suffix}', f'{{"n":"x"}}{suffix}')
        for n, suffix in enumerate(suffixes)
    ]
    df = create_df(spark, "n int, list string, object string", records)
    parsed = rows(
        df.select("n", parse_json_array("list"), parse_json_fields("object", ["n"]))
    )
    assert [row[1:] for row in parsed] == [(None, None)] * 5 + [(["a"], {"n": "x"})]
