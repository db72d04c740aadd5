"""The job that mends rejected lines and keeps a record of what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_parts_of_epoch
from tillroll.operators.mending import mend_customer_lines, mend_sale_lines, yearly_sales_before_and_after
from tillroll.operators.validate import CUSTOMER_FEED, SALES_FEED
from tillroll.plans import storage


def mend_feeds(spark: SparkSession, customer_lines: DataFrame, sale_lines: DataFrame, folder: str) -> DataFrame:
    """Mend what can be mended in both feeds and compare yearly sales before and after.

    ``folder/mended`` receives every mended line with its original text and the reason for which it
    was rejected, ``folder/quarantine`` the lines that stay rejected. Both become visible together.
    Returns ``state, year, sales_reported, sales_mended`` (see :func:`yearly_sales_before_and_after`).
    Each feed is read and parsed once.
    """
    origin = ["line_id", "source_file", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason", "still"]
    customers = mend_customer_lines(customer_lines).select(*origin, "customer_id", "state").checkpoint()
    year = calendar_parts_of_epoch("epoch_seconds")["year"].alias("year")
    sales = mend_sale_lines(sale_lines).select(*origin, "customer_id", "sales_price", year).checkpoint()

    stored = ["feed", "line_id", "source_file", "line", "reason"]
    rejected = customers.withColumn("feed", F.lit(CUSTOMER_FEED)).select(*stored, "still").unionByName(
        sales.withColumn("feed", F.lit(SALES_FEED)).select(*stored, "still")
    ).where("reason IS NOT NULL")
    batch = storage.new_batch_id()
    storage.write_batch(rejected.where("still IS NULL").select(*stored), f"{folder}/mended", batch)
    storage.write_batch(rejected.where("still IS NOT NULL").select(*stored), f"{folder}/quarantine", batch)
    storage.commit(spark, folder, batch)
    return yearly_sales_before_and_after(customers.where("still IS NULL"), sales.where("still IS NULL"))
