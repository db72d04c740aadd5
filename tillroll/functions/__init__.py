"""Column expressions shared by the operators; all are built-in Spark functions."""

from tillroll.functions.parsing import (
    CUSTOMER_FIELDS,
    SALE_FIELDS,
    customer_reason,
    customer_values,
    sale_reason,
    sale_values,
    split_fields,
    strict_integer,
)
from tillroll.functions.calendar import (
    calendar_parts_of_epoch,
    calendar_parts_of_hour,
    epoch_hour,
    utc_time,
)
from tillroll.functions.render import check_delimiter, header_text, report_key

__all__ = [
    "CUSTOMER_FIELDS",
    "SALE_FIELDS",
    "calendar_parts_of_epoch",
    "calendar_parts_of_hour",
    "check_delimiter",
    "customer_reason",
    "customer_values",
    "epoch_hour",
    "header_text",
    "report_key",
    "sale_reason",
    "sale_values",
    "split_fields",
    "strict_integer",
    "utc_time",
]
