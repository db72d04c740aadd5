"""The Spark line rule against a plain Python statement of it, on generated lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import lines_frame
from tillroll.operators.validate import rejected_records

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
EPOCH = (-9_223_372_036_854, 9_223_372_036_854)


def _integer(text: str, bounds) -> bool:
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all("0" <= ch <= "9" for ch in body):
        return False
    return bounds[0] <= int(text) <= bounds[1]


def expected_reason(feed: str, line: str):
    fields = line.split("#")
    if feed == "customer":
        if len(fields) < 6:
            return "too_few_fields"
        checks = [("customer_id", fields[0], INT32), ("zipcode", fields[5], INT32)]
    else:
        if len(fields) < 3:
            return "too_few_fields"
        checks = [("epoch_seconds", fields[0], EPOCH), ("customer_id", fields[1], INT32),
                  ("sales_price", fields[2], INT64)]
    for name, text, bounds in checks:
        if not _integer(text, bounds):
            return f"bad_{name}"
    return None


numbers = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.integers(min_value=0, max_value=10**6).map(lambda n: f"+{n:08d}"),
    st.sampled_from(["", " 1", "1 ", "1.5", "$3", "١٢", "1e3", "0x1F", "-", "+", "9223372036854",
                     "9223372036855", "-9223372036855", "2147483647", "2147483648", "1\r"]),
)
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="#\n"), max_size=6)
field = st.one_of(numbers, texts)
lines = st.lists(field, min_size=0, max_size=8).map("#".join)


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=[HealthCheck.data_too_large, HealthCheck.too_slow],
)
@given(st.lists(lines, min_size=40, max_size=60), st.lists(lines, min_size=40, max_size=60))
def test_reasons_equal_brute_force(spark, customer_lines, sale_lines):
    got = {
        (r["feed"], r["line_id"]): r["reason"]
        for r in rejected_records(
            lines_frame(spark, customer_lines), lines_frame(spark, sale_lines, start=10_000)
        ).collect()
    }
    want = {}
    for i, line in enumerate(customer_lines):
        reason = expected_reason("customer", line)
        if reason:
            want[("customer", i)] = reason
    for i, line in enumerate(sale_lines):
        reason = expected_reason("sales", line)
        if reason:
            want[("sales", 10_000 + i)] = reason
    assert got == want
