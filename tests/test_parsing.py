"""Line validity, typed values and rejection reasons of both feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_frame
from tillroll.operators.validate import (
    filter_valid_customers,
    filter_valid_sales,
    ingest_customers,
    ingest_sales,
    rejected_records,
)

# Each entry is (feed, line, reason); a None reason means the line is valid.
CASES = [
    ("customer", "1#n#s#c#CA#02134", None),
    ("customer", "+2#n#s#c#CA#1#extra", None),
    ("customer", "-3#####0", None),
    ("customer", '4#"n#s#c#CA#1', None),
    ("customer", "", "too_few_fields"),
    ("customer", "5#n#s#c#CA", "too_few_fields"),
    ("customer", "6#n#s#c#CA#", "bad_zipcode"),
    ("customer", "7#n#s#c#CA#94043-1234", "bad_zipcode"),
    ("customer", "8#n#Apt #4#c#CA#1", "bad_zipcode"),
    ("customer", " 9#n#s#c#CA#1", "bad_customer_id"),
    ("customer", "2147483648#n#s#c#CA#1", "bad_customer_id"),
    ("customer", "id#name#street#city#state#zip", "bad_customer_id"),
    ("customer", "10#n#s#c#CA#1\r", "bad_zipcode"),
    ("customer", "11#n#s#c#CA#١٢", "bad_zipcode"),
    ("sales", "-1#1#0", None),
    ("sales", "0#007#+5#extra", None),
    ("sales", "0#1#9223372036854775807", None),
    ("sales", "1454313600000#1#5", None),
    ("sales", "0#1", "too_few_fields"),
    ("sales", "0,1,5", "too_few_fields"),
    ("sales", "0#1#19.99", "bad_sales_price"),
    ("sales", "0#1#5 ", "bad_sales_price"),
    ("sales", "0#1#9223372036854775808", "bad_sales_price"),
    ("sales", "0##5", "bad_customer_id"),
    ("sales", "2016-02-01#1#5", "bad_epoch_seconds"),
    ("sales", "9223372036855#1#5", "bad_epoch_seconds"),
    ("sales", "-9223372036854#1#5", None),
    ("sales", "0#1#١٢", "bad_sales_price"),
    ("sales", "0#1#$5", "bad_sales_price"),
]


def _frames(spark):
    cust = [line for feed, line, _ in CASES if feed == "customer"]
    sales = [line for feed, line, _ in CASES if feed == "sales"]
    return lines_frame(spark, cust), lines_frame(spark, sales, start=1000)


def test_reasons_match_table(spark):
    cust, sales = _frames(spark)
    got = {
        (r["feed"], r["line"]): r["reason"]
        for r in rejected_records(cust, sales).collect()
    }
    expected = {(feed, line): reason for feed, line, reason in CASES if reason}
    assert got == expected


def test_valid_plus_rejected_is_everything(spark):
    cust, sales = _frames(spark)
    rejected = rejected_records(cust, sales).count()
    valid = filter_valid_customers(cust).count() + filter_valid_sales(sales).count()
    assert rejected + valid == len(CASES)


def test_typed_values(spark):
    cust, sales = _frames(spark)
    rows = {r["line_id"]: r for r in ingest_customers(cust).collect()}
    assert rows[0]["zipcode"] == 2134 and rows[0]["customer_id"] == 1
    assert rows[1]["customer_id"] == 2
    assert rows[2]["customer_id"] == -3 and rows[2]["state"] == "" and rows[2]["zipcode"] == 0
    assert rows[3]["name"] == '"n'
    srows = {r["line_id"]: r for r in ingest_sales(sales).collect()}
    assert srows[1001]["customer_id"] == 7 and srows[1001]["sales_price"] == 5
    assert srows[1002]["sales_price"] == 9223372036854775807
    assert ingest_sales(sales).schema["epoch_seconds"].dataType.simpleString() == "bigint"
    assert ingest_customers(cust).schema["zipcode"].dataType.simpleString() == "int"


def test_null_lines_are_rejected_not_fatal(spark):
    frame = spark.createDataFrame(
        [(1, "a", None, None)], "line_id BIGINT, source_file STRING, landed_at TIMESTAMP, line STRING"
    )
    rows = rejected_records(frame, frame).collect()
    assert sorted(r["reason"] for r in rows) == ["too_few_fields", "too_few_fields"]
    assert ingest_sales(frame).count() == 0


@pytest.mark.parametrize("line", ["1#2#3", "1#2#3#", "1#2#3##x"])
def test_extra_fields_do_not_matter(spark, line):
    assert ingest_sales(lines_frame(spark, [line])).select(F.sum("sales_price")).first()[0] == 3
