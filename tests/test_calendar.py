"""UTC calendar parts and wall-clock times against Python's calendar arithmetic."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_parts_of_epoch, epoch_hour, utc_time

EPOCH = datetime.datetime(1970, 1, 1)


def test_parts_and_times_equal_brute_force(spark):
    rng = random.Random(7)
    lo, hi = -62_135_596_800, 253_402_300_799  # 0001-01-01 to 9999-12-31 23:59:59
    # Edges: the epoch, one second either side, leap days, and the range ends.
    epochs = [0, -1, 1, 951_782_400, 951_868_799, 1_456_790_399, lo, hi, -86_400, 3_599, 3_600]
    epochs += [rng.randint(lo, hi) for _ in range(3000)]
    df = spark.createDataFrame([(e,) for e in epochs], "e BIGINT")
    parts = calendar_parts_of_epoch("e")
    rows = df.select(
        "e", *[parts[p].alias(p) for p in ("year", "month", "day", "hour")],
        utc_time("e").cast("string").alias("t"), epoch_hour("e").alias("h"),
    ).collect()
    for r in rows:
        want = EPOCH + datetime.timedelta(seconds=r["e"])
        assert (r["year"], r["month"], r["day"], r["hour"]) == (want.year, want.month, want.day, want.hour)
        assert r["t"] == want.isoformat(sep=" ")
        assert r["h"] == r["e"] // 3600


def test_parts_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(1_459_641_600 + 9 * 3600,)], "e BIGINT")  # made-up sale time
    got = []
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata", "Pacific/Chatham"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            parts = calendar_parts_of_epoch("e")
            got.append(tuple(df.select(*[parts[p] for p in ("year", "month", "day", "hour")]).first())
                       + (df.select(utc_time("e").cast("string")).first()[0],))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert len(set(got)) == 1 and got[0][3] == 9
