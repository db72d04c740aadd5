"""Looking ahead: how customers come back, and what a state will sell."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_parts_of_epoch
from tillroll.operators.enrich import join_sales_state

MONTHS = 12
#: How far a year may grow or shrink against the one before it, for the forecast.
GROWTH = (0.5, 2.0)


def customer_retention(sales: DataFrame, states: DataFrame) -> DataFrame:
    """How many customers buy again in each month after their first purchase.

    A purchase is a sale with a positive price. One row per ``state``, month of first purchase
    (``first_year``, ``first_month``) and ``months_later`` with a purchase: ``buyers`` in that month
    out of all ``customers`` who began in the first one. Repeated lines change nothing.
    """
    parts = calendar_parts_of_epoch("epoch_seconds")
    bought = (
        sales.where("sales_price > 0")
        .select("customer_id", (parts["year"].cast("bigint") * MONTHS + parts["month"] - 1).alias("month"))
        .distinct()
    )
    since_first = bought.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    buyers = join_sales_state(since_first, states).groupBy("state", "first", (F.col("month") - F.col("first")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("buyers")
    )
    began = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("state", "first"))
    return buyers.select(
        "state",
        F.floor(F.col("first") / MONTHS).cast("int").alias("first_year"),
        (F.pmod("first", F.lit(MONTHS)) + 1).cast("int").alias("first_month"),
        F.col("months_later").cast("int").alias("months_later"),
        "buyers",
        began.alias("customers"),
    )


def _total(values: Sequence[Column]) -> Column:
    return sum(values[1:], values[0])


def _last_year(history: Sequence[Column], ahead: int) -> Column:
    return history[len(history) - MONTHS + ahead]


def _mean_of_years(history: Sequence[Column], ahead: int) -> Column:
    same_month = history[(len(history) + ahead) % MONTHS :: MONTHS]
    return _total(same_month) / len(same_month)


def _last_year_grown(history: Sequence[Column], ahead: int) -> Column:
    last, before = _total(history[-MONTHS:]), _total(history[-2 * MONTHS : -MONTHS])
    growth = F.when((last > 0) & (before > 0), F.least(F.greatest(last / before, F.lit(GROWTH[0])), F.lit(GROWTH[1]))).otherwise(1.0)
    return _last_year(history, ahead) * growth


#: Forecasts of the month ``ahead`` (from 0) of a monthly history. All repeat a history that repeats itself.
METHODS: dict[str, Callable[[Sequence[Column], int], Column]] = {
    "last_year": _last_year,
    "mean_of_years": _mean_of_years,
    "last_year_grown": _last_year_grown,
}


def monthly_histories(monthly: DataFrame, first_year: int, years: int) -> DataFrame:
    """One row per state with its sales in each month as doubles, ``m0`` onwards; 0 where it sold nothing.

    ``monthly`` has ``state, year, month, sales``. Other years are left out; a state without sales in
    ``years`` has no row.
    """
    at = (F.col("year") - first_year) * MONTHS + F.col("month") - 1
    within = monthly.where(F.col("year").between(first_year, first_year + years - 1))
    month = lambda i: F.coalesce(F.sum(F.when(at == i, F.col("sales").cast("double"))), F.lit(0.0))
    return within.groupBy("state").agg(*[month(i).alias(f"m{i}") for i in range(years * MONTHS)])


def forecast_errors(histories: DataFrame, held_out: int = 3) -> DataFrame:
    """Add ``errors``: each method's mean absolute error on the last ``held_out`` months.

    The methods forecast those months from the ones before them, so the errors are those that a
    forecast made back then would have had.
    """
    months = [F.col(name) for name in histories.columns if name != "state"]
    known, unseen = months[:-held_out], months[-held_out:]
    off = lambda method: _total([F.abs(method(known, i) - actual) for i, actual in enumerate(unseen)]) / held_out
    return histories.withColumn("errors", F.struct(*[off(method).alias(name) for name, method in METHODS.items()]))


def state_sales_forecast(monthly: DataFrame, first_year: int, years: int = 3, ahead: int = 3) -> DataFrame:
    """Each state's sales in the ``ahead`` months after the history: ``state, year, month, forecast``.

    Every state is forecast by the method that would have been nearest in the history's last months
    (see :func:`forecast_errors`); also returns that ``method`` and its ``error``.
    """
    measured = forecast_errors(monthly_histories(monthly, first_year, years), ahead)
    months = [F.col(f"m{i}") for i in range(years * MONTHS)]
    least = F.least(*[F.col(f"errors.{name}") for name in METHODS])
    chosen = F.coalesce(*[F.when(F.col(f"errors.{name}") == least, F.lit(name)) for name in METHODS])
    rows = [
        F.struct(
            F.lit(first_year + years + i // MONTHS).alias("year"), F.lit(i % MONTHS + 1).alias("month"),
            F.coalesce(*[F.when(chosen == name, method(months, i)) for name, method in METHODS.items()]).alias("forecast"),
        )
        for i in range(ahead)
    ]
    return measured.select("state", F.explode(F.array(*rows)).alias("row"), chosen.alias("method"), least.alias("error")).select(
        "state", "row.*", "method", "error"
    )
