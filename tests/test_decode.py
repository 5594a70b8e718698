"""Line parsing, payload decoding, compat decoding, encoding and masking."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.functions.parsing import decode_payload
from roadlens.functions.text import encode_message, mask_non_ascii
from roadlens.operators import decode
from roadlens.sources.lines import read_readings_csv, read_segments_csv
from tests.fixtures import READING_LINES, SEGMENT_LINES

FEED_SCHEMA = "message_id long, value string, arrived_at timestamp"
# Every line and payload in this file is made up for the tests.


def _feed(spark, values):
    rows = [(i, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_wrapped_and_bare_lines_decode_alike(spark):
    line = "OK,60,50,0,0,2026-05-30T10:00:00,4,1,100001"
    values = [json.dumps(line + "\n"), line, line + "\n", json.dumps(line + "\r\n")]
    out = decode.decode_messages(_feed(spark, values), with_event_time=True).orderBy("message_id").collect()
    assert all(r.valid for r in out)
    assert {(r.report_id, r.avg_measured_time, r.avg_speed, r.vehicle_count) for r in out} == {("100001", 60.0, 50.0, 4.0)}
    assert out[0].event_time is not None


def test_long_id_kept_whole_and_cut_in_compat_mode(spark):
    value = json.dumps("OK,60,50,0,0,t,4,1,1000011\n")
    default = decode.decoded_readings(_feed(spark, [value])).first()
    compat = decode.decode_messages_compat(_feed(spark, [value])).first()
    assert default.report_id == "1000011"
    assert compat.report_id == "100001"


def test_compat_rejects_decimal_counts_and_zero_counts(spark):
    values = ['"OK,60,50,0,0,t,7.0,1,100001\\n"', '"OK,60,50,0,0,t,0,1,100001\\n"', '"OK,60,50,0,0,t,3,1,100001\\n"']
    out = decode.decode_messages_compat(_feed(spark, values)).collect()
    assert [r.message_id for r in out] == [2]
    assert decode.decoded_readings(_feed(spark, values)).count() == 3


@pytest.mark.parametrize(
    "value",
    [
        "",
        "{}",
        "null",
        "123",
        "status,avgMeasuredTime,avgSpeed,extID,medianMeasuredTime,TIMESTAMP,vehicleCount,_id,REPORT_ID",
        '"OK,60,50,0,0,t,4,1',
        "OK,NaN,50,0,0,t,4,1,100001",
        "OK,n/a,50,0,0,t,4,1,100001",
        "OK,,50,0,0,t,4,1,100001",
    ],
)
def test_junk_and_bad_lines_are_rejected(spark, value):
    assert decode.rejected_messages(_feed(spark, [value])).count() == 1


def test_quoted_status_and_extra_field_are_valid(spark):
    values = ['"\\"OK\\",60,50,0,0,t,4,1,100001\\n"', "OK,60,50,0,0,t,4,1,100001,extra"]
    assert decode.rejected_messages(_feed(spark, values)).count() == 0


def test_csv_readers_fail_or_drop(spark, scratch):
    path = f"{scratch}/readings"
    lines = ["status,avgMeasuredTime,avgSpeed,extID,medianMeasuredTime,TIMESTAMP,vehicleCount,_id,REPORT_ID"]
    spark.createDataFrame([(x,) for x in lines + READING_LINES], "value string").coalesce(1).write.text(path)
    kept = read_readings_csv(spark, path, on_error="drop")
    assert kept.count() == len(READING_LINES)
    assert set(kept.columns) == {"report_id", "avg_measured_time", "avg_speed", "vehicle_count"}
    with pytest.raises(Exception):
        read_readings_csv(spark, path, on_error="fail").collect()


def test_segments_csv_round_trip(spark, scratch):
    path = f"{scratch}/segments"
    spark.createDataFrame([(x,) for x in SEGMENT_LINES], "value string").coalesce(1).write.text(path)
    seg = read_segments_csv(spark, path)
    rows = {r.report_id: r for r in seg.collect()}
    assert len(rows) == 6
    assert rows["100001"].street_1 == "Nørre Alle" and rows["100001"].lat_1 == 56.1 and rows["100001"].city_2 == "Alby"


def test_masking(spark):
    names = ["S\u00f8v\u00e6j", "A\u030arhus", "\u00c5rhus", "Plain Road", ""]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    out = [r.m for r in df.select(mask_non_ascii(F.col("name")).alias("m")).collect()]
    assert out == ["SXvXj", "AXrhus", "Xrhus", "Plain Road", ""]


line_text = st.text(
    alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=60
)


@settings(max_examples=40, deadline=None)
@given(lines=st.lists(line_text, min_size=1, max_size=20))
def test_encode_then_decode_returns_the_line(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    enc = df.select("line", encode_message(F.col("line")).alias("value"))
    for r in enc.collect():
        assert json.loads(r.value) == r.line + "\n"
    back = enc.select("line", decode_payload(F.col("value")).alias("decoded")).collect()
    assert all(r.decoded == r.line for r in back)
