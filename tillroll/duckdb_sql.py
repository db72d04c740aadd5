"""DuckDB statements that state independently what the batch jobs return.

They run over the feed tables registered as views under their own names
(``customer_feed``, ``sale_feed``, ``feed_manifest``) and serve the tests as
an oracle written in another engine: validity by whole-field patterns,
states by ``arg_max``, grains by ``ROLLUP``. DuckDB lists are 1-based and
its ``concat`` skips NULLs, unlike Spark.
"""

# Shared building blocks: typed valid customers and sales, resolved states.
_BASE = r"""
cust_fields AS (
  SELECT line_id, source_file, landed_at, line, string_split(line, '#') AS f FROM customer_feed),
cust_checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS v_id,
    CASE WHEN len(f) >= 6 AND regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS v_zip
  FROM cust_fields),
customers AS (
  SELECT line_id, source_file, landed_at, line, v_id AS customer_id, f[2] AS name, f[3] AS street,
         f[4] AS city, f[5] AS state, v_zip AS zipcode
  FROM cust_checked WHERE len(f) >= 6 AND v_id IS NOT NULL AND v_zip IS NOT NULL),
sale_fields AS (
  SELECT line_id, source_file, landed_at, line, string_split(line, '#') AS f FROM sale_feed),
sale_checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) BETWEEN -9223372036854 AND 9223372036854
         THEN TRY_CAST(f[1] AS BIGINT) END AS v_epoch,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS v_cust,
    CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS v_price
  FROM sale_fields),
sales AS (
  SELECT line_id, source_file, landed_at, line, v_epoch AS epoch_seconds, v_cust AS customer_id,
         v_price AS sales_price
  FROM sale_checked
  WHERE len(f) >= 3 AND v_epoch IS NOT NULL AND v_cust IS NOT NULL AND v_price IS NOT NULL),
states AS (SELECT customer_id, arg_max(state, line_id) AS state FROM customers GROUP BY customer_id),
enriched AS (
  SELECT s.*, coalesce(st.state, 'null') AS state, make_timestamp(epoch_seconds * 1000000) AS t
  FROM sales s LEFT JOIN states st USING (customer_id)),
parts AS (
  SELECT *, year(t)::INT AS year, month(t)::INT AS month, day(t)::INT AS day, hour(t)::INT AS hour
  FROM enriched),
rollup5 AS (
  SELECT state, (4 - bit_count(GROUPING(year, month, day, hour)))::INT AS level,
         year, month, day, hour, sum(sales_price)::BIGINT AS sales
  FROM parts GROUP BY state, ROLLUP(year, month, day, hour)),
keyed AS (
  SELECT *, state || '#' || coalesce(year::VARCHAR, '') || '#' || coalesce(month::VARCHAR, '') || '#'
            || coalesce(day::VARCHAR, '') || '#' || coalesce(hour::VARCHAR, '') || '#' AS report_key
  FROM rollup5)
"""


def _with(body: str) -> str:
    return "WITH" + _BASE + body


VALID_CUSTOMER_LINES = _with("SELECT line_id, line FROM customers")
VALID_SALE_LINES = _with("SELECT line_id, line FROM sales")
TYPED_CUSTOMERS = _with(
    "SELECT line_id, customer_id, name, street, city, state, zipcode FROM customers"
)
TYPED_SALES = _with("SELECT line_id, epoch_seconds, customer_id, sales_price FROM sales")
CUSTOMER_STATE_LINES = _with("SELECT line_id, customer_id, state FROM customers")
RESOLVED_STATES = _with("SELECT customer_id, state FROM states")
REJECTED_LINES = _with(r"""
SELECT 'customer' AS feed, line_id, line,
  CASE WHEN coalesce(len(f), 0) < 6 THEN 'too_few_fields'
       WHEN v_id IS NULL THEN 'bad_customer_id' ELSE 'bad_zipcode' END AS reason
FROM cust_checked WHERE NOT (coalesce(len(f), 0) >= 6 AND v_id IS NOT NULL AND v_zip IS NOT NULL)
UNION ALL
SELECT 'sales', line_id, line,
  CASE WHEN coalesce(len(f), 0) < 3 THEN 'too_few_fields'
       WHEN v_epoch IS NULL THEN 'bad_epoch_seconds'
       WHEN v_cust IS NULL THEN 'bad_customer_id' ELSE 'bad_sales_price' END
FROM sale_checked
WHERE NOT (coalesce(len(f), 0) >= 3 AND v_epoch IS NOT NULL AND v_cust IS NOT NULL AND v_price IS NOT NULL)
""")
SALE_TIMES = _with("SELECT line_id, epoch_seconds, t AS sale_time FROM enriched")
SALE_CALENDAR_PARTS = _with("SELECT line_id, year, month, day, hour FROM parts")
SALES_WITH_STATE = _with(
    "SELECT line_id, epoch_seconds, customer_id, sales_price, state FROM enriched"
)
SALES_TIME_LEVELS = _with("""
SELECT line_id, lvl::INT AS level, state,
  CASE WHEN lvl >= 1 THEN year END AS year, CASE WHEN lvl >= 2 THEN month END AS month,
  CASE WHEN lvl >= 3 THEN day END AS day, CASE WHEN lvl >= 4 THEN hour END AS hour, sales_price
FROM parts, (SELECT unnest([4, 3, 2, 1, 0]) AS lvl) levels
""")
SALES_ROLLUP = _with("SELECT state, level, year, month, day, hour, sales FROM rollup5")
SALES_BY_HOUR = _with("SELECT state, year, month, day, hour, sales FROM rollup5 WHERE level = 4")
SALES_BY_DAY = _with("SELECT state, year, month, day, sales FROM rollup5 WHERE level = 3")
SALES_BY_MONTH = _with("SELECT state, year, month, sales FROM rollup5 WHERE level = 2")
SALES_BY_YEAR = _with("SELECT state, year, sales FROM rollup5 WHERE level = 1")
SALES_BY_STATE = _with("SELECT state, sales FROM rollup5 WHERE level = 0")
REPORT_KEYS = _with("SELECT state, level, year, month, day, hour, report_key FROM keyed")
REPORT_BODY_LINES = _with("SELECT report_key, report_key || sales::VARCHAR AS line FROM keyed")
SORTED_REPORT_KEYS = _with("""
SELECT row_number() OVER (ORDER BY report_key)::BIGINT AS line_no, report_key, sales
FROM keyed
""")
NUMBERED_REPORT = _with("""
SELECT row_number() OVER (ORDER BY section, report_key)::BIGINT AS line_no, line
FROM (SELECT 0 AS section, '' AS report_key, 'State#Year#Month#Day#Hour#Sales#' AS line
      UNION ALL SELECT 1, report_key, report_key || sales::VARCHAR FROM keyed)
""")
PIPE_REPORT = _with("""
SELECT row_number() OVER (ORDER BY section, report_key)::BIGINT AS line_no, line
FROM (SELECT 0 AS section, '' AS report_key, 'State|Year|Month|Day|Hour|Sales|' AS line
      UNION ALL SELECT 1, replace(report_key, '#', '|'), replace(report_key, '#', '|') || sales::VARCHAR
      FROM keyed)
""")
CALENDAR_ORDERED_ROLLUP = _with("""
SELECT row_number() OVER (ORDER BY state, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST,
                          hour NULLS FIRST)::BIGINT AS line_no,
       state, level, year, month, day, hour, sales
FROM rollup5
""")
LATEST_CUSTOMER_RECORDS = _with("""
SELECT customer_id, arg_max(name, line_id) AS name, arg_max(street, line_id) AS street,
       arg_max(city, line_id) AS city, arg_max(state, line_id) AS state,
       arg_max(zipcode, line_id) AS zipcode, max(line_id) AS line_id
FROM customers GROUP BY customer_id
""")
MOVED_CUSTOMERS = _with("""
SELECT customer_id, count(*) AS valid_lines, count(DISTINCT state)::INT AS states_seen,
       arg_min(state, line_id) AS first_state, arg_max(state, line_id) AS last_state
FROM customers GROUP BY customer_id HAVING count(DISTINCT state) >= 2
""")
ODD_STATE_SPELLINGS = _with("""
SELECT state, count(*) AS lines, count(DISTINCT customer_id) AS customers
FROM customers WHERE NOT regexp_full_match(state, '[A-Z]{2}') GROUP BY state
""")
CUSTOMERS_WITH_NO_SALES = _with("""
SELECT customer_id, state FROM states
WHERE customer_id NOT IN (SELECT customer_id FROM sales)
""")
ORPHAN_SALES = _with("""
SELECT customer_id, count(*) AS sale_lines, sum(sales_price)::BIGINT AS sales
FROM sales WHERE customer_id NOT IN (SELECT customer_id FROM states) GROUP BY customer_id
""")
CUSTOMER_TOTALS = _with("""
SELECT customer_id, any_value(state) AS state, count(*) AS sale_lines, sum(sales_price)::BIGINT AS sales
FROM enriched GROUP BY customer_id
""")
DELIVERY_LINE_COUNTS = _with("""
SELECT 'customer' AS feed, source_file, landed_at, count(*) AS total_lines,
       count(*) FILTER (WHERE len(f) >= 6 AND v_id IS NOT NULL AND v_zip IS NOT NULL) AS valid_lines,
       count(*) FILTER (WHERE NOT (coalesce(len(f), 0) >= 6 AND v_id IS NOT NULL AND v_zip IS NOT NULL)) AS rejected_lines
FROM cust_checked GROUP BY source_file, landed_at
UNION ALL
SELECT 'sales', source_file, landed_at, count(*),
       count(*) FILTER (WHERE len(f) >= 3 AND v_epoch IS NOT NULL AND v_cust IS NOT NULL AND v_price IS NOT NULL),
       count(*) FILTER (WHERE NOT (coalesce(len(f), 0) >= 3 AND v_epoch IS NOT NULL AND v_cust IS NOT NULL AND v_price IS NOT NULL))
FROM sale_checked GROUP BY source_file, landed_at
""")
REPEATED_SALE_LINES = _with("""
SELECT line, count(*) AS copies, count(DISTINCT (source_file, landed_at)) AS deliveries
FROM sales GROUP BY line HAVING count(*) >= 2
""")
LATE_DELIVERIES = _with("""
SELECT source_file, landed_at, count(*) AS late_lines,
       make_timestamp(min(epoch_seconds) * 1000000) AS earliest_sale
FROM sales WHERE floor(epoch(landed_at))::BIGINT - epoch_seconds > 172800
GROUP BY source_file, landed_at
""")
MANIFEST_CHECK = _with("""
, arrived AS (
  SELECT feed, source_file, row_number() OVER (PARTITION BY feed, source_file ORDER BY landed_at)::INT AS delivery_no,
         delivered_lines
  FROM (SELECT 'customers' AS feed, source_file, landed_at, count(*) AS delivered_lines
        FROM customer_feed GROUP BY ALL
        UNION ALL SELECT 'sales', source_file, landed_at, count(*) FROM sale_feed GROUP BY ALL)),
announced AS (
  SELECT feed, source_file,
         row_number() OVER (PARTITION BY feed, source_file ORDER BY announced_at, delivery_id)::INT AS delivery_no,
         declared_lines
  FROM feed_manifest)
SELECT coalesce(a.feed, d.feed) AS feed, coalesce(a.source_file, d.source_file) AS source_file,
       coalesce(a.delivery_no, d.delivery_no) AS delivery_no, a.declared_lines,
       coalesce(d.delivered_lines, 0)::BIGINT AS delivered_lines,
       CASE WHEN d.delivered_lines IS NULL THEN 'missing' WHEN a.declared_lines IS NULL THEN 'unannounced'
            WHEN d.delivered_lines = a.declared_lines THEN 'ok'
            WHEN d.delivered_lines < a.declared_lines THEN 'short' ELSE 'long' END AS status
FROM announced a FULL JOIN arrived d USING (feed, source_file, delivery_no)
""")
FIRST_DELIVERY_ROLLUP = _with("""
, first_landing AS (SELECT source_file, min(landed_at) AS landed_at FROM sale_feed GROUP BY source_file),
first_parts AS (SELECT p.* FROM parts p JOIN first_landing USING (source_file, landed_at))
SELECT state, (4 - bit_count(GROUPING(year, month, day, hour)))::INT AS level,
       year, month, day, hour, sum(sales_price)::BIGINT AS sales
FROM first_parts GROUP BY state, ROLLUP(year, month, day, hour)
""")
DELIVERY_ROLLUP_DELTAS = _with("""
SELECT source_file, landed_at, state, (4 - bit_count(GROUPING(year, month, day, hour)))::INT AS level,
       year, month, day, hour, sum(sales_price)::BIGINT AS sales
FROM parts GROUP BY source_file, landed_at, state, ROLLUP(year, month, day, hour)
""")
TOP_THREE_STATES_PER_MONTH = _with("""
SELECT year, month, rank, state, sales FROM (
  SELECT year, month, state, sales,
         row_number() OVER (PARTITION BY year, month ORDER BY sales DESC, state)::INT AS rank
  FROM rollup5 WHERE level = 2)
WHERE rank <= 3
""")
QUARANTINED_LINES = _with(r"""
SELECT 'customer' AS feed, line_id, source_file, line,
  CASE WHEN coalesce(len(f), 0) < 6 THEN 'too_few_fields'
       WHEN v_id IS NULL THEN 'bad_customer_id' ELSE 'bad_zipcode' END AS reason
FROM cust_checked WHERE NOT (coalesce(len(f), 0) >= 6 AND v_id IS NOT NULL AND v_zip IS NOT NULL)
UNION ALL
SELECT 'sales', line_id, source_file, line,
  CASE WHEN coalesce(len(f), 0) < 3 THEN 'too_few_fields'
       WHEN v_epoch IS NULL THEN 'bad_epoch_seconds'
       WHEN v_cust IS NULL THEN 'bad_customer_id' ELSE 'bad_sales_price' END
FROM sale_checked
WHERE NOT (coalesce(len(f), 0) >= 3 AND v_epoch IS NOT NULL AND v_cust IS NOT NULL AND v_price IS NOT NULL)
""")
SALES_TABLE = _with("""
SELECT line_id, source_file, landed_at, epoch_seconds, customer_id, sales_price,
       year(make_timestamp(epoch_seconds * 1000000))::INT AS year,
       month(make_timestamp(epoch_seconds * 1000000))::INT AS month
FROM sales
""")
CUSTOMER_STATE_TABLE = _with("""
SELECT customer_id, arg_max(state, line_id) AS state, max(line_id) AS line_id
FROM customers GROUP BY customer_id
""")
CUSTOMER_STATE_HISTORY = _with("""
SELECT line_id, customer_id, state, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY line_id) AS valid_to,
       lead(line_id) OVER (PARTITION BY customer_id ORDER BY line_id) IS NULL AS is_current
FROM customers
""")


def _topic(messages: str, body: str) -> str:
    """Statements over topic messages: the sale CTEs re-pointed at ``messages``."""
    base = _BASE.replace(
        "SELECT line_id, source_file, landed_at, line, string_split(line, '#') AS f FROM sale_feed",
        "SELECT topic_partition, record_offset, record_time, record_value AS line, "
        f"string_split(record_value, '#') AS f FROM ({messages})",
    ).replace(
        "SELECT line_id, source_file, landed_at, line, v_epoch AS epoch_seconds",
        "SELECT topic_partition, record_offset, record_time, line, v_epoch AS epoch_seconds",
    )
    return "WITH" + base + body


TOPIC_ROLLUP = _topic("SELECT * FROM sale_topic", "SELECT state, level, year, month, day, hour, sales FROM rollup5")
TOPIC_ROLLUP_ONCE_PER_MESSAGE = _topic(
    "SELECT * FROM sale_topic QUALIFY row_number() OVER "
    "(PARTITION BY record_key, record_value ORDER BY topic_partition, record_offset) = 1",
    "SELECT state, level, year, month, day, hour, sales FROM rollup5",
)
TOPIC_REJECTS = _topic("SELECT * FROM sale_topic", """
SELECT topic_partition, record_offset, line AS record_value,
  CASE WHEN coalesce(len(f), 0) < 3 THEN 'too_few_fields'
       WHEN v_epoch IS NULL THEN 'bad_epoch_seconds'
       WHEN v_cust IS NULL THEN 'bad_customer_id' ELSE 'bad_sales_price' END AS reason
FROM sale_checked
WHERE NOT (coalesce(len(f), 0) >= 3 AND v_epoch IS NOT NULL AND v_cust IS NOT NULL AND v_price IS NOT NULL)
""")
TOPIC_LATE_MESSAGES = _topic("SELECT * FROM sale_topic", """
SELECT topic_partition, record_offset, epoch_seconds,
       floor(epoch(record_time))::BIGINT - epoch_seconds AS delay_seconds
FROM sales WHERE floor(epoch(record_time))::BIGINT - epoch_seconds > 3600
""")
LATE_REVISIONS_BY_MONTH = _with("""
SELECT state, year, month, sum(sales_price)::BIGINT AS sales,
       sum(CASE WHEN floor(epoch(landed_at))::BIGINT - epoch_seconds > 172800 THEN sales_price ELSE 0 END)::BIGINT
         AS late_sales,
       count(*) FILTER (WHERE floor(epoch(landed_at))::BIGINT - epoch_seconds > 172800) AS late_lines
FROM parts GROUP BY state, year, month
""")
REJECTS_BY_FILE = _with(r"""
SELECT feed, source_file, reason, count(*) AS lines FROM (
  SELECT 'customer' AS feed, source_file,
    CASE WHEN coalesce(len(f), 0) < 6 THEN 'too_few_fields'
         WHEN v_id IS NULL THEN 'bad_customer_id' ELSE 'bad_zipcode' END AS reason
  FROM cust_checked WHERE NOT (coalesce(len(f), 0) >= 6 AND v_id IS NOT NULL AND v_zip IS NOT NULL)
  UNION ALL
  SELECT 'sales', source_file,
    CASE WHEN coalesce(len(f), 0) < 3 THEN 'too_few_fields'
         WHEN v_epoch IS NULL THEN 'bad_epoch_seconds'
         WHEN v_cust IS NULL THEN 'bad_customer_id' ELSE 'bad_sales_price' END
  FROM sale_checked
  WHERE NOT (coalesce(len(f), 0) >= 3 AND v_epoch IS NOT NULL AND v_cust IS NOT NULL AND v_price IS NOT NULL))
GROUP BY feed, source_file, reason
""")

SALES_BY_STATE_WHEN_SOLD = _with("""
SELECT coalesce(then_state, 'null') AS state_when_sold, state AS state_reported, year(t)::INT AS year,
       count(*) AS sale_lines, sum(sales_price)::BIGINT AS sales
FROM (SELECT s.line_id, s.state, s.t, s.sales_price, arg_max(c.state, c.line_id) AS then_state
      FROM enriched s LEFT JOIN customers c
        ON c.customer_id = s.customer_id AND epoch_us(c.landed_at) <= s.epoch_seconds::HUGEINT * 1000000
      GROUP BY ALL)
GROUP BY ALL
""")
RETURNING_CUSTOMERS = _with("""
, months AS (SELECT DISTINCT customer_id, state, year * 12::BIGINT + month - 1 AS m FROM parts WHERE sales_price > 0),
firsts AS (SELECT customer_id, min(m) AS first FROM months GROUP BY customer_id),
began AS (SELECT state, first, count(*) AS customers FROM firsts JOIN (SELECT DISTINCT customer_id, state FROM months) USING (customer_id) GROUP BY ALL)
SELECT state, (first // 12)::INT AS first_year, (first % 12 + 1)::INT AS first_month, (m - first)::INT AS months_later,
       count(*) AS buyers, any_value(customers) AS customers
FROM months JOIN firsts USING (customer_id) JOIN began USING (state, first) GROUP BY state, first, m
""")
MONTHLY_SALES_AFTER_REFUNDS = _with("""
, totals AS (
  SELECT *, sum(sales_price) OVER (PARTITION BY customer_id ORDER BY epoch_seconds, line_id ROWS UNBOUNDED PRECEDING) AS total FROM parts),
owing AS (
  SELECT *, greatest(0, -min(total) OVER (PARTITION BY customer_id ORDER BY epoch_seconds, line_id ROWS UNBOUNDED PRECEDING)) AS owed FROM totals),
heights AS (
  SELECT *, total + owed AS height, owed - lag(owed, 1, 0) OVER (PARTITION BY customer_id ORDER BY epoch_seconds, line_id) AS open FROM owing),
lowest AS (
  SELECT *, min(height) OVER (PARTITION BY customer_id ORDER BY epoch_seconds, line_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later
  FROM heights)
SELECT state, year, month, sum(sales_price)::BIGINT AS sales,
       sum(CASE WHEN sales_price > 0 THEN greatest(0, later - (height - sales_price)) ELSE 0 END - open)::BIGINT AS sales_kept, sum(open)::BIGINT AS refunds_open
FROM lowest GROUP BY ALL
""")
YEARLY_SALES_BEFORE_AND_AFTER_MENDING = _with(r"""
, trimmed AS (
  SELECT feed, line_id, len(f) AS n, f[5] AS state, trim(f[1], E' \t\r') AS a, trim(f[2], E' \t\r') AS b, trim(f[3], E' \t\r') AS c, trim(f[6], E' \t\r') AS z
  FROM (SELECT 'c' AS feed, line_id, f FROM cust_checked WHERE line_id NOT IN (SELECT line_id FROM customers)
        UNION ALL SELECT 's', line_id, f FROM sale_checked WHERE line_id NOT IN (SELECT line_id FROM sales))),
typed AS (
  SELECT feed, line_id, n, state,
    CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS first,
    CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS INT) END AS second,
    CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT)
         WHEN regexp_full_match(c, '[$]?[+-]?[0-9]+[.][0-9][0-9]') THEN TRY_CAST(replace(replace(c, '$', ''), '.', '') AS BIGINT) END AS price,
    CASE WHEN regexp_full_match(z, '[+-]?[0-9]+') THEN TRY_CAST(z AS INT)
         WHEN regexp_full_match(z, '[0-9]{5}-[0-9]{4}') THEN left(z, 5)::INT END AS zip
  FROM trimmed),
more_customers AS (
  SELECT line_id, customer_id, state FROM customers
  UNION ALL SELECT line_id, first, state FROM typed
  WHERE feed = 'c' AND n >= 6 AND first BETWEEN -2147483648 AND 2147483647 AND zip IS NOT NULL),
more_sales AS (
  SELECT epoch_seconds, customer_id, sales_price FROM sales
  UNION ALL SELECT first, second, price FROM typed
  WHERE feed = 's' AND n >= 3 AND first BETWEEN -9223372036854 AND 9223372036854 AND second IS NOT NULL AND price IS NOT NULL),
more_states AS (SELECT customer_id, arg_max(state, line_id) AS state FROM more_customers GROUP BY customer_id),
mended AS (
  SELECT coalesce(state, 'null') AS state, year(make_timestamp(epoch_seconds * 1000000))::INT AS year, sum(sales_price)::BIGINT AS sales_mended
  FROM more_sales LEFT JOIN more_states USING (customer_id) GROUP BY ALL)
SELECT state, year, sales AS sales_reported, sales_mended
FROM (SELECT state, year, sales FROM rollup5 WHERE level = 1) FULL JOIN mended USING (state, year)
""")
