"""Hand-written feeds with their expected reports, through text files and back.

The customer and sale rows below are invented for these tests.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import lines_frame
from tillroll.operators.report import read_report
from tillroll.plans.batch import sales_report

F1_CUSTOMERS = [
    "1#Acme Inc#1 First Ave#Fresno#CA#93650",
    "2#Bolt LLC#2 Second St#San Jose#CA#95112",
    "3#Cove Co#3 Harbor Rd#Boston#MA#02134",
    "4#Dune Ltd#4 Desert Way#Reno#NV#89501",
]
F1_SALES = [
    "1454313600#1#100",
    "1454317199#2#50",
    "1454320800#1#7",
    "1475280000#2#1000",
    "1483228800#1#-20",
    "1456790399#3#300",
    "1454313600#99#5",
]
F1_EXPECTED = """State#Year#Month#Day#Hour#Sales#
CA#####1137
CA#2016####1157
CA#2016#10###1000
CA#2016#10#1##1000
CA#2016#10#1#0#1000
CA#2016#2###157
CA#2016#2#1##157
CA#2016#2#1#10#7
CA#2016#2#1#8#150
CA#2017####-20
CA#2017#1###-20
CA#2017#1#1##-20
CA#2017#1#1#0#-20
MA#####300
MA#2016####300
MA#2016#2###300
MA#2016#2#29##300
MA#2016#2#29#23#300
null#####5
null#2016####5
null#2016#2###5
null#2016#2#1##5
null#2016#2#1#8#5""".splitlines()

F3_CUSTOMERS = [
    "1#n#s#c#CA#1",
    "1#n#s#c#NY#1",
    "1#n#s#c#TX#bad",
    "2#n#s#c#null#1",
    "3#n#s#c#WA#98101-0001",
    "4#n#s#c##1",
]
F3_SALES = ["0#1#10", "0#1#10", "0#2#1", "0#3#2", "-1#4#0"]
F3_EXPECTED = """State#Year#Month#Day#Hour#Sales#
#####0
#1969####0
#1969#12###0
#1969#12#31##0
#1969#12#31#23#0
NY#####20
NY#1970####20
NY#1970#1###20
NY#1970#1#1##20
NY#1970#1#1#0#20
null#####3
null#1970####3
null#1970#1###3
null#1970#1#1##3
null#1970#1#1#0#3""".splitlines()

F4_EXPECTED = """State|Year|Month|Day|Hour|Sales|
CA|2016|2|1|10|7
CA|2016|2|1|8|150
CA|2016|2|1||157
CA|2016|2|||157
CA|2016||||157
CA|||||157""".splitlines()


def _write(folder: str, name: str, lines: list[str], ending: str = "\n") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + ending for line in lines))
    return path


def _report(spark, scratch, customers, sales, delimiter="#", ending="\n", min_partitions=None):
    cust = _write(scratch, "customers.txt", customers, ending)
    sale = _write(scratch, "sales.txt", sales, ending)
    out = os.path.join(scratch, "report")
    sales_report(spark, cust, sale, out, delimiter=delimiter, min_partitions=min_partitions,
                     quarantine_table=os.path.join(scratch, "quarantine"))
    rows = read_report(spark, out).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
    return [r["line"] for r in rows]


def test_f1_basic_report(spark, scratch):
    assert _report(spark, scratch, F1_CUSTOMERS, F1_SALES) == F1_EXPECTED


def test_f1_with_crlf_and_partition_hint(spark, scratch):
    assert _report(spark, scratch, F1_CUSTOMERS, F1_SALES, ending="\r\n", min_partitions=5) == F1_EXPECTED


def test_f3_last_valid_line_wins_and_null_merges(spark, scratch):
    assert _report(spark, scratch, F3_CUSTOMERS, F3_SALES) == F3_EXPECTED


def test_f4_pipe_puts_subtotals_last(spark, scratch):
    assert _report(spark, scratch, F1_CUSTOMERS, F1_SALES[:3], delimiter="|") == F4_EXPECTED


def test_f5_empty_sales_gives_header_only(spark, scratch):
    assert _report(spark, scratch, F1_CUSTOMERS, []) == ["State#Year#Month#Day#Hour#Sales#"]


def test_f5_empty_customers_files_everything_under_null(spark, scratch):
    lines = _report(spark, scratch, [], F1_SALES)
    assert lines[1] == "null#####1442"


def test_report_from_line_frames(spark, scratch):
    out = os.path.join(scratch, "report")
    sales_report(spark, lines_frame(spark, F3_CUSTOMERS), lines_frame(spark, F3_SALES), out)
    assert [r["line"] for r in read_report(spark, out).orderBy("line_no").collect()] == F3_EXPECTED


def test_existing_output_folder_fails(spark, scratch):
    out = os.path.join(scratch, "report")
    os.makedirs(out)
    with pytest.raises(Exception):
        sales_report(spark, lines_frame(spark, F3_CUSTOMERS), lines_frame(spark, F3_SALES), out)


@pytest.mark.parametrize("delimiter", ["", "1", "a2"])
def test_bad_delimiters_are_refused(spark, scratch, delimiter):
    with pytest.raises(ValueError):
        sales_report(spark, lines_frame(spark, F3_CUSTOMERS), lines_frame(spark, F3_SALES),
                         os.path.join(scratch, "r"), delimiter=delimiter)


def test_delimiter_is_literal_text(spark, scratch):
    lines = _report(spark, scratch, F3_CUSTOMERS, F3_SALES, delimiter="%s")
    assert lines[0] == "State%sYear%sMonth%sDay%sHour%sSales%s"
    assert "NY%s%s%s%s%s20" in lines
