"""Small hand-checkable inputs built in the test session.

The segment and reading lines are made up for the tests; the names are chosen
to exercise the rules (a street shared by two cities, a segment spanning two
streets, one spanning two cities, one leaving the rectangle, one unused).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import SEGMENTS_SCHEMA

SEGMENT_LINES = [
    "100001,Nørre Alle,56.1,10.2,Alby,Nørre Alle,56.2,10.3,Alby",
    "100002,Nørre Alle,56.3,10.4,Borup,Nørre Alle,56.4,10.5,Borup",
    "100003,Ring Road,56.5,10.5,Alby,Harbour Way,56.6,10.6,Alby",
    "100004,Coast Road,56.0,10.5,Alby,Coast Road,56.5,10.5,Borup",
    "100005,Long Lane,56.9,10.9,Corby,Long Lane,57.1,10.9,Corby",
    "100006,Quiet Row,56.5,10.5,Alby,Quiet Row,56.6,10.6,Alby",
]

READING_LINES = [
    "OK,60,50,0,0,t,4,1,100001",
    "OK,80,40,0,0,t,0,2,100001",
    "OK,100,30,0,0,t,8,3,100002",
    "OK,40,80,0,0,t,12,4,100003",
    "OK,120,20,0,0,t,6,5,100004",
    "OK,600,10,0,0,t,2,6,100005",
    "OK,700,4,0,0,t,0,7,100005",
    "OK,50,60,0,0,t,9,8,999999",
]


def segments_df(spark: SparkSession) -> DataFrame:
    rows = []
    for line in SEGMENT_LINES:
        f = line.split(",")
        rows.append((f[0], f[1], float(f[2]), float(f[3]), f[4], f[5], float(f[6]), float(f[7]), f[8]))
    return spark.createDataFrame(rows, SEGMENTS_SCHEMA)


def readings_df(spark: SparkSession) -> DataFrame:
    rows = []
    for line in READING_LINES:
        f = line.split(",")
        rows.append((int(f[7]), f[8], f[0], float(f[1]), float(f[2]), 0, 0.0, float(f[6]), None))
    schema = (
        "reading_id long, report_id string, status string, avg_measured_time double, avg_speed double, "
        "ext_id long, median_measured_time double, vehicle_count double, observed_at timestamp"
    )
    return spark.createDataFrame(rows, schema)
