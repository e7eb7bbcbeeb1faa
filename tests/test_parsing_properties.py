"""Parsing laws: it inverts rendering, and never drops a row or raises."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from log_rows import rows_of
from rasflow.functions.parsing import decode_payload, parse_log_lines
from rasflow.functions.rendering import format_log_lines, json_quote
from rasflow.schema import EVENT_SCHEMA

token = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=" \n\r"), min_size=1, max_size=8
)
message = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r"), max_size=30)
moment = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
    lambda t: t.replace(microsecond=0)
)
event = st.tuples(
    token,
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    token,
    token,
    moment,
    token,
    token,
    token,
    message,
)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40))
def test_parse_inverts_render(spark, events):
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    back = parse_log_lines(format_log_lines(df))
    assert sorted(rows_of(back), key=repr) == sorted(rows_of(df), key=repr)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=60)), min_size=1, max_size=40))
def test_parse_keeps_every_row(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    parsed = rows_of(parse_log_lines(df))
    assert len(parsed) == len(lines)
    assert all(r[-1] is not None for r in parsed)


@SETTINGS
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40), min_size=1, max_size=30))
def test_json_payloads_decode_to_their_line(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    quoted = df.select(json_quote(df["value"]).alias("q"))
    decoded = quoted.select(decode_payload(quoted["q"].cast("binary"), "json").alias("line"))
    assert sorted(r[0] for r in rows_of(decoded)) == sorted(lines)


def test_malformed_fields_become_null(spark):
    head = "- 1 2005.10.01 N1 2005-10-01-00.00.01.999999 N1 RAS KERNEL FATAL"
    cases = [
        head + " a  b ",
        head,
        "- 1 2005.10.01",
        "",
        None,
        head.replace(" 1 ", " x "),
        head.replace("2005-10-01-00.00.01.999999", "bad"),
        head.replace("2005-10-01-00.00.01.999999", "2005-10-01-00.00.01"),
        head.replace("2005-10-01-00.00.01.999999", "2005-13-01-00.00.01.000000"),
        " " + head + " m",
        '"' + head + ' m"',
        head.replace(" 1 ", " 1.5 "),
        head.replace(" 1 ", " 99999999999999999999 "),
    ]
    df = spark.createDataFrame([(x,) for x in cases], "value string")
    got = rows_of(parse_log_lines(df))
    sec = dt.datetime(2005, 10, 1, 0, 0, 1)
    assert got[0] == ("-", 1, "2005.10.01", "N1", sec, "RAS", "KERNEL", "FATAL", "a  b ")
    assert got[1][-1] == ""
    assert got[2] == ("-", 1, "2005.10.01", None, None, None, None, None, "")
    assert got[3] == ("", None, None, None, None, None, None, None, "")
    assert got[4] == (None,) * 8 + ("",)
    assert got[5][1] is None and got[5][4] == sec
    assert got[6][4] is None and got[6][1] == 1
    assert got[7][4] is None and got[8][4] is None
    assert got[9][:3] == ("", None, "1") and got[9][7] == "KERNEL" and got[9][8] == "FATAL m"
    assert got[10][0] == '"-' and got[10][8] == 'm"'
    assert got[11][1] is None and got[12][1] is None
