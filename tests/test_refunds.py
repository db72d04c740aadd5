"""Refunds against a plain stack of purchases, on made-up sales of which one customer has most."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

from tillroll.operators.refunds import refunds_to_purchase_month

SALES = "line_id BIGINT, epoch_seconds BIGINT, customer_id INT, sales_price BIGINT"
STATES = {1: "CA", 2: "NY", 3: "CA"}


def booked(sales) -> set[tuple]:
    """Each customer's purchases on a stack; a refund takes from the top."""
    months: dict = defaultdict(lambda: [0, 0, 0])
    stacks: dict = defaultdict(list)
    for _, epoch, customer, price in sorted(sales, key=lambda row: (row[1], row[0])):
        at = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=epoch)
        own = months[STATES.get(customer, "null"), at.year, at.month]
        own[0] += price
        if price > 0:
            own[1] += price
            stacks[customer].append([price, own])
        due = max(0, -price)
        while due and stacks[customer]:
            top = stacks[customer][-1]
            part = min(due, top[0])
            top[0] -= part
            top[1][1] -= part
            due -= part
            if not top[0]:
                stacks[customer].pop()
        own[1] -= due
        own[2] += due
    return {(*month, *sums) for month, sums in months.items()}


def test_refunds_equal_a_stack_of_purchases(spark):
    states = spark.createDataFrame(list(STATES.items()), "customer_id INT, state STRING")
    for seed, prices in enumerate([(-9, 9), (-9, 5), (-3, 20)]):
        draw = random.Random(seed)
        # Few distinct times: many sales share a second or an hour, some lie before 1970.
        sales = [(i, draw.randrange(-300, 900) * 1800 * draw.choice([1, 7]), draw.choice([1, 1, 1, 1, 2, 3, 4]), draw.randint(*prices)) for i in range(900)]
        found = refunds_to_purchase_month(spark.createDataFrame(sales, SALES), states)
        rows = [tuple(row) for row in found.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == booked(sales)


def test_no_sales_give_no_months(spark):
    states = spark.createDataFrame([], "customer_id INT, state STRING")
    assert refunds_to_purchase_month(spark.createDataFrame([], SALES), states).count() == 0
