"""SQL stating what the jobs in ``shoplens.plans.jobs`` return, in DuckDB's dialect.

Each constant states, over the tables registered as views under their own
names (``shop_events``, ``event_export``, ``job_runs``), what the job of the
same name returns. The test suite runs them in DuckDB and compares the rows
with Spark's. Integer text is checked against a pattern before casting,
because DuckDB would round '12.7' where the jobs return null.
"""



def _staged_from(source: str) -> str:
    """Raw events of ``source`` (a table or a parenthesised query) to staged events."""
    return f"""
SELECT
  TRY_CAST(event_time AS TIMESTAMP) AS eventTime,
  NULLIF(trim(event_type), '') AS eventType,
  TRY_CAST(product_id AS INTEGER) AS productId,
  category_id AS categoryId,
  NULLIF(trim(category_code), '') AS categoryCode,
  NULLIF(trim(brand), '') AS brand,
  CAST(price AS FLOAT) AS price,
  TRY_CAST(user_id AS INTEGER) AS userId,
  NULLIF(trim(user_session), '') AS userSession
FROM {source}
WHERE event_time IS NOT NULL AND event_type IS NOT NULL
  AND product_id IS NOT NULL AND user_id IS NOT NULL
"""


_VALID = """price > 0 AND NOT isnan(price) AND productId IS NOT NULL AND userId <> 0
  AND brand <> '' AND eventType IN ('view', 'cart', 'purchase')"""


def _clean_from(source: str, category: str = "electronics.smartphone", brand: str = "Realme", user: int = 0) -> str:
    """Raw events of ``source`` to clean events: staged, deduplicated, filled with the given values, filtered."""
    return f"""
SELECT * FROM (
  SELECT eventTime, eventType, productId, categoryId,
    coalesce(categoryCode, '{category}') AS categoryCode,
    coalesce(brand, '{brand}') AS brand,
    coalesce(price, CAST(0 AS FLOAT)) AS price,
    coalesce(userId, {user}) AS userId,
    userSession
  FROM (SELECT DISTINCT * FROM ({_staged_from(source)}))
)
WHERE {_VALID}
"""


# Raw shop events to staged events.
STAGED_EVENTS_SQL = _staged_from("shop_events")

# Staged events, deduplicated, filled and filtered.
CLEAN_EVENTS_SQL = _clean_from("shop_events")

# The clean table of the main export and the late delivery together.
_BOTH = "(SELECT * FROM shop_events UNION ALL SELECT * FROM late_events)"
MERGE_LATE_EVENTS_SQL = _clean_from(_BOTH)
MERGE_WITH_OWN_FILLS_SQL = _clean_from(_BOTH, "unknown", "unknown", -1)

EXPORT_STAGED_CSV_SQL = STAGED_EVENTS_SQL
EXPORT_CLEAN_CSV_SQL = CLEAN_EVENTS_SQL

# Rejected raw events with the first rule they fail.
QUARANTINE_REJECTED_EVENTS_SQL = f"""
SELECT TRY_CAST(event_time AS TIMESTAMP) AS eventTime, NULLIF(trim(event_type), '') AS eventType,
  TRY_CAST(product_id AS INTEGER) AS productId, category_id AS categoryId,
  NULLIF(trim(category_code), '') AS categoryCode, NULLIF(trim(brand), '') AS brand,
  CAST(price AS FLOAT) AS price, TRY_CAST(user_id AS INTEGER) AS userId,
  NULLIF(trim(user_session), '') AS userSession, 'missing_field' AS reason
FROM shop_events
WHERE event_time IS NULL OR event_type IS NULL OR product_id IS NULL OR user_id IS NULL
UNION ALL
SELECT * FROM (
  SELECT *, CASE
    WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'bad_price'
    WHEN productId IS NULL THEN 'bad_product'
    WHEN userId IS NULL OR userId = 0 THEN 'bad_user'
    WHEN coalesce(brand, 'Realme') = '' THEN 'bad_brand'
    WHEN eventType IS NULL OR eventType NOT IN ('view', 'cart', 'purchase') THEN 'bad_type'
  END AS reason
  FROM (SELECT DISTINCT * FROM ({STAGED_EVENTS_SQL})))
WHERE reason IS NOT NULL
"""

_CLEAN = f"WITH clean AS ({CLEAN_EVENTS_SQL})"
_MAIN = "CASE WHEN strpos(categoryCode, '.') > 0 THEN split_part(categoryCode, '.', 1) ELSE categoryCode END"
_BAND = (
    "CASE WHEN price >= 1000 THEN 5 WHEN price >= 500 THEN 4 WHEN price >= 200 THEN 3 "
    "WHEN price >= 100 THEN 2 WHEN price >= 50 THEN 1 WHEN price IS NOT NULL THEN 0 END"
)
_LABELS = "['$0-50', '$50-100', '$100-200', '$200-500', '$500-1000', '$1000-2000']"

STAGE_RAW_EVENTS_SQL = STAGED_EVENTS_SQL
CLEAN_RAW_EVENTS_SQL = CLEAN_EVENTS_SQL

DROP_MISSING_KEYS_SQL = """
SELECT * FROM shop_events
WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL
"""

CAST_COLUMNS_SQL = """
SELECT TRY_CAST(event_time AS TIMESTAMP) AS event_time, event_type,
  TRY_CAST(product_id AS INTEGER) AS product_id, category_id, category_code, brand,
  CAST(price AS FLOAT) AS price, TRY_CAST(user_id AS INTEGER) AS user_id, user_session
FROM shop_events
"""

RENAME_COLUMNS_SQL = """
SELECT event_time AS eventTime, event_type AS eventType, product_id AS productId,
  category_id AS categoryId, category_code AS categoryCode, brand, price,
  user_id AS userId, user_session AS userSession
FROM shop_events
"""

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM event_export"

FILL_DEFAULTS_SQL = """
SELECT eventTime, eventType, productId, categoryId,
  coalesce(categoryCode, 'electronics.smartphone') AS categoryCode,
  coalesce(brand, 'Realme') AS brand, coalesce(price, '0') AS price,
  coalesce(userId, '0') AS userId, userSession
FROM event_export
"""

FILTER_VALID_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT eventTime, eventType, productId, categoryId,
    coalesce(categoryCode, 'electronics.smartphone') AS categoryCode,
    coalesce(brand, 'Realme') AS brand, coalesce(price, CAST(0 AS FLOAT)) AS price,
    coalesce(userId, 0) AS userId, userSession
  FROM ({STAGED_EVENTS_SQL}))
WHERE {_VALID}
"""

_INT_TEXT = "'^[+-]?[0-9]+$'"

CLEAN_STAGED_TEXT_SQL = f"""
WITH t AS (
  SELECT DISTINCT
    NULLIF(trim(eventTime), '') AS eventTime, NULLIF(trim(eventType), '') AS eventType,
    NULLIF(trim(productId), '') AS productId, NULLIF(trim(categoryId), '') AS categoryId,
    NULLIF(trim(categoryCode), '') AS categoryCode, NULLIF(trim(brand), '') AS brand,
    NULLIF(trim(price), '') AS price, NULLIF(trim(userId), '') AS userId,
    NULLIF(trim(userSession), '') AS userSession
  FROM event_export
), f AS (
  SELECT eventTime, eventType, productId, categoryId,
    coalesce(categoryCode, 'electronics.smartphone') AS categoryCode,
    coalesce(brand, 'Realme') AS brand, coalesce(price, '0') AS price,
    coalesce(userId, '0') AS userId, userSession
  FROM t
), c AS (
  SELECT
    TRY_CAST(eventTime AS TIMESTAMP) AS eventTime, eventType,
    CASE WHEN regexp_matches(productId, {_INT_TEXT}) THEN TRY_CAST(productId AS INTEGER) END AS productId,
    CASE WHEN regexp_matches(categoryId, {_INT_TEXT}) THEN TRY_CAST(categoryId AS BIGINT) END AS categoryId,
    categoryCode, brand,
    CASE WHEN regexp_matches(price, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^(NaN)$')
      THEN TRY_CAST(price AS FLOAT) END AS price,
    CASE WHEN regexp_matches(userId, {_INT_TEXT}) THEN TRY_CAST(userId AS INTEGER) END AS userId,
    userSession
  FROM f
)
SELECT * FROM c
WHERE price > 0 AND NOT isnan(price) AND productId IS NOT NULL AND userId <> 0
  AND eventType IN ('view', 'cart', 'purchase')
"""

FILTER_EVENT_TYPE_SQL = f"{_CLEAN} SELECT * FROM clean WHERE eventType = 'view'"

SORT_ROWS_SQL = f"""{_CLEAN} SELECT * FROM clean
ORDER BY price DESC NULLS LAST, eventTime ASC NULLS LAST, eventType ASC NULLS LAST,
  productId ASC NULLS LAST, categoryId ASC NULLS LAST, categoryCode ASC NULLS LAST,
  brand ASC NULLS LAST, userId ASC NULLS LAST, userSession ASC NULLS LAST"""

MISSING_COUNTS_SQL = f"""{_CLEAN} SELECT
  count(*) FILTER (WHERE eventTime IS NULL) AS eventTime,
  count(*) FILTER (WHERE eventType IS NULL OR eventType = '') AS eventType,
  count(*) FILTER (WHERE productId IS NULL) AS productId,
  count(*) FILTER (WHERE categoryId IS NULL) AS categoryId,
  count(*) FILTER (WHERE categoryCode IS NULL OR categoryCode = '') AS categoryCode,
  count(*) FILTER (WHERE brand IS NULL OR brand = '') AS brand,
  count(*) FILTER (WHERE price IS NULL) AS price,
  count(*) FILTER (WHERE userId IS NULL) AS userId,
  count(*) FILTER (WHERE userSession IS NULL OR userSession = '') AS userSession
FROM clean"""

RAW_MISSING_COUNTS_SQL = """SELECT
  count(*) FILTER (WHERE event_time IS NULL OR event_time = '') AS event_time,
  count(*) FILTER (WHERE event_type IS NULL OR event_type = '') AS event_type,
  count(*) FILTER (WHERE product_id IS NULL) AS product_id,
  count(*) FILTER (WHERE category_id IS NULL) AS category_id,
  count(*) FILTER (WHERE category_code IS NULL OR category_code = '') AS category_code,
  count(*) FILTER (WHERE brand IS NULL OR brand = '') AS brand,
  count(*) FILTER (WHERE price IS NULL) AS price,
  count(*) FILTER (WHERE user_id IS NULL) AS user_id,
  count(*) FILTER (WHERE user_session IS NULL OR user_session = '') AS user_session
FROM shop_events"""

DISTINCT_COUNTS_SQL = f"""{_CLEAN} SELECT
  count(DISTINCT eventTime) AS eventTime, count(DISTINCT eventType) AS eventType,
  count(DISTINCT productId) AS productId, count(DISTINCT categoryId) AS categoryId,
  count(DISTINCT categoryCode) AS categoryCode, count(DISTINCT brand) AS brand,
  count(DISTINCT price) AS price, count(DISTINCT userId) AS userId,
  count(DISTINCT userSession) AS userSession
FROM clean"""

RECORD_COUNT_SQL = f"{_CLEAN} SELECT count(*) AS count FROM clean"

EVENT_TYPE_COUNTS_SQL = f"{_CLEAN} SELECT eventType, count(*) AS count FROM clean GROUP BY 1 ORDER BY 2 DESC, 1"

PRICE_SUMMARY_SQL = f"""{_CLEAN} SELECT count(price) AS count, avg(CAST(price AS DOUBLE)) AS mean,
  stddev_samp(CAST(price AS DOUBLE)) AS stddev, min(CAST(price AS DOUBLE)) AS min,
  max(CAST(price AS DOUBLE)) AS max FROM clean"""

HOURLY_ACTIVITY_SQL = f"{_CLEAN} SELECT CAST(hour(eventTime) AS INTEGER) AS hour, count(*) AS count FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST"

HOURLY_TYPE_COUNTS_SQL = f"{_CLEAN} SELECT CAST(hour(eventTime) AS INTEGER) AS hour, eventType, count(*) AS count FROM clean GROUP BY 1, 2"

DAILY_EVENT_COUNTS_SQL = f"""{_CLEAN} SELECT CAST(eventTime AS DATE) AS day, eventType, count(*) AS count
FROM clean WHERE eventTime IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

PRICE_BAND_COUNTS_SQL = f"""{_CLEAN} SELECT {_LABELS}[b + 1] AS price_range, CAST(b AS INTEGER) AS band_index, count AS count
FROM (SELECT {_BAND} AS b, count(*) AS count FROM clean GROUP BY 1) ORDER BY b"""

CATEGORY_PRICE_BANDS_SQL = f"""{_CLEAN} SELECT main_category, {_LABELS}[b + 1] AS price_range,
  CAST(b AS INTEGER) AS band_index, count
FROM (SELECT {_MAIN} AS main_category, {_BAND} AS b, count(*) AS count FROM clean GROUP BY 1, 2)"""

CLEANING_STAGE_COUNTS_SQL = f"""
SELECT 0 AS stage_index, 'raw' AS stage, (SELECT count(*) FROM shop_events) AS rows
UNION ALL SELECT 1, 'staged', (SELECT count(*) FROM ({STAGED_EVENTS_SQL}))
UNION ALL SELECT 2, 'deduplicated', (SELECT count(*) FROM (SELECT DISTINCT * FROM ({STAGED_EVENTS_SQL})))
UNION ALL SELECT 3, 'clean', (SELECT count(*) FROM ({CLEAN_EVENTS_SQL}))
"""

TOP_VIEWED_PRODUCTS_SQL = f"""{_CLEAN} SELECT productId, count(*) AS count FROM clean
WHERE eventType = 'view' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

MOST_EXPENSIVE_EVENTS_SQL = f"""{_CLEAN} SELECT productId, brand, CAST(price AS DOUBLE) AS price FROM clean
ORDER BY price DESC, productId, brand LIMIT 10"""

TOP_USERS_SQL = f"{_CLEAN} SELECT userId, count(*) AS count FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"

TOP_VIEWED_BRANDS_SQL = f"""{_CLEAN} SELECT brand, count(*) AS count FROM clean
WHERE eventType = 'view' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"""

TOP_BRANDS_BY_AVG_PRICE_SQL = f"""{_CLEAN} SELECT brand, avg(CAST(price AS DOUBLE)) AS avg_price FROM clean
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

TOP_BRANDS_SQL = f"{_CLEAN} SELECT brand, count(*) AS count FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"

TOP_CATEGORIES_SQL = f"""{_CLEAN} SELECT {_MAIN} AS main_category, count(*) AS count FROM clean
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"""

_TOP5 = f"""top AS (SELECT {_MAIN} AS main_category, count(*) AS count FROM clean
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5)"""

BRAND_SHARE_SQL = f"""{_CLEAN} SELECT brand, count(*) AS count,
  100.0 * count(*) / (SELECT count(*) FROM clean) AS pct FROM clean GROUP BY 1"""

CATEGORY_SHARE_SQL = f"""{_CLEAN}, {_TOP5}
SELECT main_category, count, 100.0 * count / (SELECT sum(count) FROM top) AS pct FROM top"""

BRAND_SUMMARY_SQL = f"""{_CLEAN} SELECT brand, count(*) AS events,
  count(*) FILTER (WHERE eventType = 'view') AS views,
  count(*) FILTER (WHERE eventType = 'cart') AS carts,
  count(*) FILTER (WHERE eventType = 'purchase') AS purchases,
  avg(CAST(price AS DOUBLE)) AS avg_price,
  100.0 * count(*) / (SELECT count(*) FROM clean) AS pct
FROM clean GROUP BY 1"""

BRAND_REVENUE_SQL = f"""{_CLEAN} SELECT brand, count(*) AS purchases, sum(CAST(price AS DOUBLE)) AS revenue
FROM clean WHERE eventType = 'purchase' GROUP BY 1 ORDER BY 3 DESC, 1, 2 LIMIT 20"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{_CLEAN} SELECT main_category, CAST(rank AS INTEGER) AS rank, productId, views FROM (
  SELECT main_category, productId, views,
    row_number() OVER (PARTITION BY main_category ORDER BY views DESC, productId) AS rank
  FROM (SELECT {_MAIN} AS main_category, productId, count(*) AS views FROM clean
        WHERE eventType = 'view' GROUP BY 1, 2))
WHERE rank <= 3"""

TOP_CATEGORY_PRICES_SQL = f"""{_CLEAN}, {_TOP5}
SELECT {_MAIN} AS main_category, CAST(price AS DOUBLE) AS price FROM clean
WHERE {_MAIN} IN (SELECT main_category FROM top)"""

CATEGORY_MEDIAN_PRICE_SQL = f"""{_CLEAN}, {_TOP5}
SELECT {_MAIN} AS main_category, quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price FROM clean
WHERE {_MAIN} IN (SELECT main_category FROM top) GROUP BY 1"""

CATEGORY_BOX_STATS_SQL = f"""{_CLEAN}, {_TOP5},
p AS (SELECT {_MAIN} AS main_category, CAST(price AS DOUBLE) AS price FROM clean
      WHERE {_MAIN} IN (SELECT main_category FROM top)),
q AS (SELECT main_category, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
        quantile_cont(price, 0.75) AS q3 FROM p GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.main_category, q1, median, q3, iqr, lower_fence, upper_fence,
  least(q1, min(price) FILTER (WHERE price >= lower_fence)) AS lower_whisker,
  greatest(q3, max(price) FILTER (WHERE price <= upper_fence)) AS upper_whisker
FROM f JOIN p USING (main_category)
GROUP BY f.main_category, q1, median, q3, iqr, lower_fence, upper_fence"""

PRICE_OUTLIERS_SQL = f"""{_CLEAN},
q AS (SELECT {_MAIN} AS main_category, quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1,
        quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3 FROM clean GROUP BY 1),
f AS (SELECT main_category, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT clean.*, f.main_category, lower_fence, upper_fence
FROM clean JOIN f ON {_MAIN} = f.main_category
WHERE CAST(price AS DOUBLE) < lower_fence OR CAST(price AS DOUBLE) > upper_fence"""

_VARS = ["price", "userId", "productId", "categoryId"]
# Each variable is widened to double and then shifted by its minimum, which
# keeps these plain sums of squares accurate; correlation does not change under a shift.
CORRELATION_MATRIX_SQL = _CLEAN + ", v AS (SELECT " + ", ".join(
    f"CAST({c} AS DOUBLE) - (SELECT min(CAST({c} AS DOUBLE)) FROM clean) AS {c}" for c in _VARS
) + " FROM clean) " + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, CASE
      WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 THEN NULL
      WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0
        OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL
      WHEN '{a}' = '{b}' THEN 1.0
      ELSE greatest(-1.0, least(1.0, covar_samp({a}, {b}) /
        (stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) * stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL))))
      END AS corr FROM v"""
    for a in _VARS
    for b in _VARS
)

PRICE_DENSITY_SQL = f"""{_CLEAN},
p AS (SELECT CAST(price AS DOUBLE) AS p FROM clean WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, 0.2 * stddev_samp(p) AS h, min(p) AS lo, max(p) AS hi FROM p),
g AS (SELECT CAST(i AS INTEGER) AS grid_index, lo - 3 * h + i * (hi - lo + 6 * h) / 199 AS x, h, n
      FROM s, range(200) r(i) WHERE h > 0)
SELECT grid_index, x, sum(exp(-0.5 * ((x - p) / h) * ((x - p) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, p GROUP BY grid_index, x, n, h"""

_FUNNEL = """
e AS (SELECT userSession, eventType, eventTime FROM clean WHERE userSession IS NOT NULL AND eventTime IS NOT NULL),
v AS (SELECT userSession, min(eventTime) AS fv FROM e WHERE eventType = 'view' GROUP BY 1),
c AS (SELECT v.userSession, min(e.eventTime) AS fc FROM v JOIN e ON e.userSession = v.userSession
      WHERE e.eventType = 'cart' AND e.eventTime >= v.fv GROUP BY 1),
pu AS (SELECT DISTINCT c.userSession FROM c JOIN e ON e.userSession = c.userSession
      WHERE e.eventType = 'purchase' AND e.eventTime >= c.fc),
k AS (SELECT (SELECT count(*) FROM v) AS s1, (SELECT count(*) FROM c) AS s2, (SELECT count(*) FROM pu) AS s3)
"""

_FUNNEL_ROWS = """
SELECT 1 AS step_index, 'view' AS step, s1 AS sessions, CAST(NULL AS DOUBLE) AS rate_from_previous,
  CASE WHEN s1 > 0 THEN 1.0 END AS rate_from_first FROM k
UNION ALL SELECT 2, 'cart', s2, CASE WHEN s1 > 0 THEN s2 / s1 END, CASE WHEN s1 > 0 THEN s2 / s1 END FROM k
UNION ALL SELECT 3, 'purchase', s3, CASE WHEN s2 > 0 THEN s3 / s2 END, CASE WHEN s1 > 0 THEN s3 / s1 END FROM k"""
CONVERSION_FUNNEL_SQL = f"{_CLEAN}, {_FUNNEL} {_FUNNEL_ROWS}"
STORED_CONVERSION_FUNNEL_SQL = f"WITH clean AS ({MERGE_LATE_EVENTS_SQL}), {_FUNNEL} {_FUNNEL_ROWS}"

SESSION_SUMMARY_SQL = f"""{_CLEAN} SELECT userSession, min(userId) AS userId, min(eventTime) AS first_time,
  max(eventTime) AS last_time, CAST(epoch(max(eventTime)) - epoch(min(eventTime)) AS BIGINT) AS duration_s,
  count(*) AS events, count(*) FILTER (WHERE eventType = 'view') AS views,
  count(*) FILTER (WHERE eventType = 'cart') AS carts,
  count(*) FILTER (WHERE eventType = 'purchase') AS purchases,
  coalesce(sum(CAST(price AS DOUBLE)) FILTER (WHERE eventType = 'purchase'), 0) AS purchase_value
FROM clean WHERE userSession IS NOT NULL GROUP BY 1"""

CATEGORY_CONVERSION_SQL = f"""{_CLEAN} SELECT {_MAIN} AS main_category,
  count(*) FILTER (WHERE eventType = 'view') AS views,
  count(*) FILTER (WHERE eventType = 'cart') AS carts,
  count(*) FILTER (WHERE eventType = 'purchase') AS purchases,
  CASE WHEN count(*) FILTER (WHERE eventType = 'view') > 0 THEN
    count(*) FILTER (WHERE eventType = 'purchase') / count(*) FILTER (WHERE eventType = 'view') END AS purchase_rate
FROM clean GROUP BY 1"""

_RUNS = "runs AS (SELECT DISTINCT * FROM job_runs)"

RUN_SUMMARY_SQL = f"""WITH {_RUNS}
SELECT row_number() OVER (ORDER BY start_time, run_id) AS row_index, run_id, job_name, status, error,
  strftime(timezone('UTC', start_time), '%Y-%m-%d %H:%M:%S') AS start_time,
  strftime(timezone('UTC', end_time), '%Y-%m-%d %H:%M:%S') AS end_time,
  round(duration_s, 2) AS duration_s
FROM runs ORDER BY row_index"""

RESUME_UNFINISHED_JOBS_SQL = f"""WITH {_RUNS},
latest AS (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY start_time DESC, run_id DESC) AS r FROM runs)
SELECT job_name, run_id AS last_run_id, start_time AS last_start_time, status AS last_status, error AS last_error
FROM latest WHERE r = 1 AND (status IS NULL OR status <> 'Success')"""

JOB_RUN_STATS_SQL = f"""WITH {_RUNS}
SELECT job_name, count(*) AS runs,
  count(*) FILTER (WHERE status = 'Success') AS succeeded,
  count(*) FILTER (WHERE status = 'Failed') AS failed,
  count(*) FILTER (WHERE status IS NULL) AS unfinished,
  avg(duration_s) FILTER (WHERE status = 'Success') AS mean_duration_s,
  max(duration_s) FILTER (WHERE status = 'Success') AS max_duration_s,
  max(start_time) AS last_start_time
FROM runs GROUP BY 1"""

EVENT_FEATURES_SQL = f"""SELECT CAST(price AS DOUBLE) AS price, brand, categoryCode,
  CAST(hour(eventTime) AS INTEGER) AS hour, eventType FROM ({STAGED_EVENTS_SQL})"""

LABEL_ENCODE_SQL = f"""WITH f AS ({EVENT_FEATURES_SQL}),
t AS (SELECT eventType AS v, CAST(row_number() OVER (ORDER BY eventType) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT eventType FROM f WHERE eventType IS NOT NULL)),
b AS (SELECT brand AS v, CAST(row_number() OVER (ORDER BY brand) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT brand FROM f WHERE brand IS NOT NULL)),
c AS (SELECT categoryCode AS v, CAST(row_number() OVER (ORDER BY categoryCode) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT categoryCode FROM f WHERE categoryCode IS NOT NULL))
SELECT f.*,
  coalesce(t.code, CAST((SELECT count(*) FROM t) AS INTEGER)) AS label,
  coalesce(b.code, CAST((SELECT count(*) FROM b) AS INTEGER)) AS brand_idx,
  coalesce(c.code, CAST((SELECT count(*) FROM c) AS INTEGER)) AS category_idx
FROM f LEFT JOIN t ON f.eventType = t.v LEFT JOIN b ON f.brand = b.v LEFT JOIN c ON f.categoryCode = c.v"""

ASSEMBLE_FEATURES_SQL = f"""SELECT [CASE WHEN price IS NULL OR isnan(price) THEN -1.0 ELSE price END,
  CAST(brand_idx AS DOUBLE), CAST(category_idx AS DOUBLE), coalesce(CAST(hour AS DOUBLE), -1.0)] AS features,
  label FROM ({LABEL_ENCODE_SQL})"""

_SPLIT = """(CAST(('0x' || substr(md5('42|' || coalesce(CAST(userId AS VARCHAR), '') || '|' ||
  coalesce(CAST(productId AS VARCHAR), '') || '|' ||
  coalesce(CAST(CAST(floor(epoch(eventTime)) AS BIGINT) AS VARCHAR), '')), 1, 8)) AS UBIGINT) % 100) < 30"""

SPLIT_TRAIN_TEST_SQL = f"SELECT *, {_SPLIT} AS is_test FROM ({STAGED_EVENTS_SQL})"

MAJORITY_CLASS_SHARE_SQL = f"""WITH t AS (SELECT * FROM ({STAGED_EVENTS_SQL}) WHERE {_SPLIT}),
c AS (SELECT eventType, count(*) AS n FROM t WHERE eventType IS NOT NULL GROUP BY 1 ORDER BY n DESC, eventType LIMIT 1)
SELECT (SELECT count(*) FROM t) AS test_rows, (SELECT eventType FROM c) AS majority_label,
  100.0 * (SELECT n FROM c) / nullif((SELECT count(*) FROM t), 0) AS majority_pct"""

CART_ABANDONMENT_SQL = f"""{_CLEAN},
s AS (SELECT {_MAIN} AS main_category, userSession,
        min(eventTime) FILTER (WHERE eventType = 'cart') AS first_cart,
        max(eventTime) FILTER (WHERE eventType = 'purchase') AS last_purchase
      FROM clean WHERE userSession IS NOT NULL AND eventTime IS NOT NULL GROUP BY 1, 2)
SELECT main_category, count(*) AS carted_sessions,
  count(*) FILTER (WHERE last_purchase IS NULL OR last_purchase < first_cart) AS abandoned_sessions,
  count(*) FILTER (WHERE last_purchase IS NULL OR last_purchase < first_cart) / count(*) AS abandonment_rate
FROM s WHERE first_cart IS NOT NULL GROUP BY 1"""

REPEAT_BUYERS_SQL = f"""{_CLEAN},
s AS (SELECT userId, userSession, count(*) AS n, sum(CAST(price AS DOUBLE)) AS value
      FROM clean WHERE eventType = 'purchase' AND userSession IS NOT NULL GROUP BY 1, 2)
SELECT userId, count(*) AS purchase_sessions, sum(n) AS purchases, sum(value) AS revenue
FROM s GROUP BY 1 HAVING count(*) > 1"""

PRICE_CHANGES_SQL = f"""{_CLEAN},
t AS (SELECT productId, eventTime, CAST(price AS DOUBLE) AS price FROM clean WHERE eventTime IS NOT NULL),
o AS (SELECT productId, price,
        row_number() OVER (PARTITION BY productId ORDER BY eventTime, price) AS first_rank,
        row_number() OVER (PARTITION BY productId ORDER BY eventTime DESC, price DESC) AS last_rank FROM t)
SELECT productId, count(*) AS events, count(DISTINCT price) AS distinct_prices,
  max(price) FILTER (WHERE first_rank = 1) AS first_price, max(price) FILTER (WHERE last_rank = 1) AS last_price,
  min(price) AS min_price, max(price) AS max_price
FROM o GROUP BY 1 HAVING count(DISTINCT price) > 1"""

BRAND_DAILY_TREND_SQL = f"""{_CLEAN},
d AS (SELECT brand, CAST(eventTime AS DATE) AS day, count(*) AS events FROM clean
      WHERE eventTime IS NOT NULL GROUP BY 1, 2)
SELECT brand, day, events,
  sum(events) OVER (PARTITION BY brand ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
    / least(7, date_diff('day', (SELECT min(day) FROM d), day) + 1) AS rolling_7d_mean
FROM d"""

_LATE_STAGED = _staged_from("late_events")

LATE_DELIVERY_PROFILE_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM ({_LATE_STAGED})),
m AS (SELECT DISTINCT * FROM ({STAGED_EVENTS_SQL})),
f AS (SELECT l.*, EXISTS (SELECT 1 FROM m WHERE
        m.eventTime IS NOT DISTINCT FROM l.eventTime AND m.eventType IS NOT DISTINCT FROM l.eventType AND
        m.productId IS NOT DISTINCT FROM l.productId AND m.categoryId IS NOT DISTINCT FROM l.categoryId AND
        m.categoryCode IS NOT DISTINCT FROM l.categoryCode AND m.brand IS NOT DISTINCT FROM l.brand AND
        m.price IS NOT DISTINCT FROM l.price AND m.userId IS NOT DISTINCT FROM l.userId AND
        m.userSession IS NOT DISTINCT FROM l.userSession) AS resent
      FROM l)
SELECT CAST(eventTime AS DATE) AS day, count(*) AS late_rows,
  count(*) FILTER (WHERE resent) AS resent_rows, count(*) FILTER (WHERE NOT resent) AS new_rows,
  count(*) FILTER (WHERE NOT resent AND coalesce(price, 0) > 0 AND NOT isnan(coalesce(price, 0))
    AND productId IS NOT NULL AND coalesce(userId, 0) <> 0 AND coalesce(brand, 'Realme') <> ''
    AND eventType IN ('view', 'cart', 'purchase')) AS new_valid_rows
FROM f GROUP BY 1"""

LATE_ARRIVAL_HOURS_SQL = f"""
WITH m AS (SELECT max(eventTime) AS e FROM ({STAGED_EVENTS_SQL})),
l AS (SELECT DISTINCT * FROM ({_LATE_STAGED})),
c AS (SELECT CAST(floor((epoch_us(m.e) - epoch_us(l.eventTime)) / 3600000000.0) AS BIGINT) AS hours_before_end,
        count(*) AS late_rows
      FROM l, m GROUP BY 1)
SELECT hours_before_end, late_rows,
  CASE WHEN hours_before_end IS NOT NULL THEN
    sum(late_rows) OVER (PARTITION BY hours_before_end IS NOT NULL ORDER BY hours_before_end
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    / sum(late_rows) OVER (PARTITION BY hours_before_end IS NOT NULL) END AS share_within
FROM c"""

PROJECT_COLUMNS_SQL = f"""{_CLEAN} SELECT eventTime AS time, productId AS product, brand, categoryCode, price,
  {_MAIN} AS main_category, CAST(round(CAST(price AS DOUBLE) * 100) AS BIGINT) AS price_cents,
  CAST(hour(eventTime) AS INTEGER) AS hour
FROM clean"""

CUSTOMER_SEGMENTS_SQL = f"""{_CLEAN},
p AS (SELECT userId, max(CAST(eventTime AS DATE)) AS last_day, count(*) AS purchases,
        round(sum(CAST(price AS DOUBLE)), 2) AS spent
      FROM clean WHERE eventType = 'purchase' AND eventTime IS NOT NULL GROUP BY 1)
SELECT userId, CAST(date_diff('day', last_day, (SELECT max(last_day) FROM p)) AS INTEGER) AS recency_days, purchases, spent,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS r_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS f_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM p"""

USER_RETENTION_SQL = f"""{_CLEAN},
a AS (SELECT DISTINCT userId, CAST(eventTime AS DATE) AS day FROM clean WHERE eventTime IS NOT NULL),
c AS (SELECT userId, min(day) AS cohort_day FROM a GROUP BY 1),
s AS (SELECT cohort_day, count(*) AS size FROM c GROUP BY 1)
SELECT cohort_day, CAST(date_diff('day', cohort_day, day) AS INTEGER) AS day_offset, count(*) AS users,
  count(*) / any_value(size) AS retention
FROM a JOIN c USING (userId) JOIN s USING (cohort_day) GROUP BY 1, 2"""

PURCHASE_JOURNEYS_SQL = f"""{_CLEAN},
b AS (SELECT userId, productId, min(eventTime) AS first_purchase FROM clean
      WHERE eventType = 'purchase' AND eventTime IS NOT NULL GROUP BY 1, 2)
SELECT b.userId, b.productId, min(v.eventTime) AS first_view, first_purchase,
  date_diff('second', min(v.eventTime), first_purchase) AS wait_s,
  count(v.eventTime) AS views, count(DISTINCT v.userSession) AS sessions
FROM b LEFT JOIN clean v
  ON v.userId = b.userId AND v.productId = b.productId AND v.eventType = 'view' AND v.eventTime <= first_purchase
GROUP BY b.userId, b.productId, first_purchase"""

_RELATED = f"""{_CLEAN},
s AS (SELECT DISTINCT userSession, productId FROM clean WHERE userSession IS NOT NULL),
n AS (SELECT productId, count(*) AS sessions FROM s GROUP BY 1),
p AS (SELECT a.productId, b.productId AS relatedProductId, count(*) AS shared_sessions
      FROM s a JOIN s b ON a.userSession = b.userSession AND a.productId <> b.productId GROUP BY 1, 2),
q AS (SELECT p.*, shared_sessions / (n.sessions + m.sessions - shared_sessions) AS similarity
      FROM p JOIN n ON n.productId = p.productId JOIN n m ON m.productId = relatedProductId),
related AS (SELECT productId, CAST(row_number() OVER (PARTITION BY productId ORDER BY similarity DESC, relatedProductId) AS INTEGER) AS rank,
              relatedProductId, shared_sessions, similarity FROM q QUALIFY rank <= 10)"""

RELATED_PRODUCTS_SQL = f"{_RELATED} SELECT * FROM related"

USER_RECOMMENDATIONS_SQL = f"""{_RELATED},
own AS (SELECT DISTINCT userId, productId FROM clean),
c AS (SELECT userId, relatedProductId AS productId, similarity AS score, own.productId AS becauseOf
      FROM own JOIN related USING (productId)
      QUALIFY row_number() OVER (PARTITION BY userId, relatedProductId ORDER BY similarity DESC, own.productId) = 1)
SELECT userId, CAST(row_number() OVER (PARTITION BY userId ORDER BY score DESC, productId) AS INTEGER) AS rank, productId, score, becauseOf
FROM c ANTI JOIN own USING (userId, productId) QUALIFY rank <= 10"""

# Clean events whose missing brands and category codes are still null.
_UNFILLED = f"""SELECT * FROM (
  SELECT * REPLACE (coalesce(price, CAST(0 AS FLOAT)) AS price, coalesce(userId, 0) AS userId)
  FROM (SELECT DISTINCT * FROM ({STAGED_EVENTS_SQL})))
WHERE {_VALID.replace("brand <>", "coalesce(brand, 'Realme') <>")}"""

ENRICHED_EVENTS_SQL = f"""WITH u AS ({_UNFILLED}),
p AS (SELECT product_id, name AS productName, NULLIF(trim(category_path), '') AS path,
        CASE WHEN list_price > 0 AND isfinite(list_price) THEN CAST(list_price AS FLOAT) END AS listPrice FROM products)
SELECT eventTime, eventType, productId, categoryId, coalesce(categoryCode, path, 'electronics.smartphone') AS categoryCode,
  coalesce(brand, 'Realme') AS brand, price, userId, userSession, productName, listPrice,
  100 * (CAST(listPrice AS DOUBLE) - CAST(price AS DOUBLE)) / CAST(listPrice AS DOUBLE) AS discountPct
FROM u LEFT JOIN p ON productId = product_id"""

DISCOUNT_EFFECT_SQL = f"""WITH e AS ({ENRICHED_EVENTS_SQL})
SELECT {_MAIN} AS main_category, price < listPrice AS discounted,
  count(*) FILTER (WHERE eventType = 'view') AS views, count(*) FILTER (WHERE eventType = 'cart') AS carts,
  count(*) FILTER (WHERE eventType = 'purchase') AS purchases,
  count(*) FILTER (WHERE eventType = 'purchase') / nullif(count(*) FILTER (WHERE eventType = 'view'), 0) AS purchase_rate,
  coalesce(sum(CAST(price AS DOUBLE)) FILTER (WHERE eventType = 'purchase'), 0) AS revenue,
  coalesce(sum(CAST(listPrice AS DOUBLE)) FILTER (WHERE eventType = 'purchase'), 0) AS list_revenue
FROM e WHERE listPrice IS NOT NULL GROUP BY 1, 2"""

FILL_VALUE_EFFECT_SQL = f"""WITH u AS ({_UNFILLED}),
v AS (SELECT 'brand' AS field, brand AS value, 'Realme' AS fill FROM u
      UNION ALL SELECT 'main_category', {_MAIN}, 'electronics' FROM u),
d AS (SELECT field, coalesce(value, fill) AS value, count(*) AS default_events, rank() OVER (PARTITION BY field ORDER BY count(*) DESC) AS default_rank
      FROM v GROUP BY 1, 2),
o AS (SELECT field, coalesce(value, 'unknown') AS value, count(*) AS unknown_events, rank() OVER (PARTITION BY field ORDER BY count(*) DESC) AS unknown_rank
      FROM v GROUP BY 1, 2)
SELECT field, value, coalesce(default_events, 0) AS default_events, coalesce(unknown_events, 0) AS unknown_events, default_rank, unknown_rank
FROM d FULL JOIN o USING (field, value)"""

SLOW_JOB_RUNS_SQL = f"""WITH {_RUNS},
ok AS (SELECT * FROM runs WHERE status = 'Success' AND duration_s IS NOT NULL AND NOT isnan(duration_s)),
h AS (SELECT run_id, job_name, start_time, duration_s, median(duration_s) OVER w AS usual_s, count(*) OVER w AS n FROM ok
      WINDOW w AS (PARTITION BY job_name ORDER BY start_time, run_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT run_id, job_name, start_time, duration_s, usual_s, CASE WHEN usual_s <> 0 THEN duration_s / usual_s END AS slowdown
FROM h WHERE n >= 5 AND duration_s > 3 * usual_s"""

# Every pair of a user's sessions is compared here, which the job avoids.
SIMULTANEOUS_SESSIONS_SQL = f"""{_CLEAN},
s AS (SELECT userId, userSession, min(eventTime) AS a, max(eventTime) AS b FROM clean
      WHERE userSession IS NOT NULL AND eventTime IS NOT NULL GROUP BY 1, 2),
o AS (SELECT s.userId, s.userSession, s.a, count(*) AS met, count(*) FILTER (WHERE t.a <= s.a AND t.b >= s.a) AS n
      FROM s JOIN s t ON t.userId = s.userId AND t.a <= s.b AND t.b >= s.a GROUP BY s.userId, s.userSession, s.a)
SELECT userId, count(*) AS sessions, count(*) FILTER (WHERE met > 1) AS overlapping_sessions, max(n) AS peak_sessions,
  min(CASE WHEN n = most THEN a END) AS peak_time
FROM (SELECT *, max(n) OVER (PARTITION BY userId) AS most FROM o) GROUP BY userId HAVING max(n) >= 2"""

CATALOGUE_AUDIT_SQL = f"""{_CLEAN},
p AS (SELECT product_id, CAST(list_price AS FLOAT) AS listed, trim(category_path, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS path FROM products),
q AS (SELECT *, coalesce(listed > 0 AND isfinite(listed), false) AS priced FROM p),
e AS (SELECT productId, count(*) AS n FROM clean GROUP BY 1),
d AS (SELECT product_id, count(*) FILTER (WHERE price > listed) AS dearer FROM q JOIN clean ON productId = product_id GROUP BY 1)
SELECT CAST(productId AS BIGINT) AS product_id, 'not_listed' AS issue, n AS events FROM e WHERE productId NOT IN (SELECT product_id FROM p)
UNION ALL SELECT product_id, 'never_traded', 0 FROM q WHERE product_id NOT IN (SELECT productId FROM e)
UNION ALL SELECT product_id, 'no_category', coalesce(n, 0) FROM q LEFT JOIN e ON productId = product_id WHERE coalesce(path, '') = ''
UNION ALL SELECT product_id, 'no_price', coalesce(n, 0) FROM q LEFT JOIN e ON productId = product_id WHERE NOT priced
UNION ALL SELECT product_id, 'outdated_price', n FROM q JOIN e ON productId = product_id JOIN d USING (product_id) WHERE priced AND 2 * dearer > n"""

INFER_MISSING_ATTRIBUTES_SQL = f"""WITH u AS ({_UNFILLED}),
cn AS (SELECT categoryId, categoryCode AS code, count(*) AS n FROM u WHERE categoryCode IS NOT NULL AND categoryId IS NOT NULL GROUP BY 1, 2),
c AS (SELECT categoryId, code, row_number() OVER (PARTITION BY categoryId ORDER BY n DESC, code) AS place FROM cn),
bn AS (SELECT productId, brand AS likely, count(*) AS n FROM u WHERE brand IS NOT NULL GROUP BY 1, 2),
b AS (SELECT productId, likely, row_number() OVER (PARTITION BY productId ORDER BY n DESC, likely) AS place FROM bn)
SELECT eventTime, eventType, u.productId, u.categoryId, coalesce(categoryCode, code, 'electronics.smartphone') AS categoryCode,
  coalesce(brand, likely, 'Realme') AS brand, price, userId, userSession,
  CASE WHEN categoryCode IS NOT NULL THEN 'given' WHEN code IS NOT NULL THEN 'inferred' ELSE 'default' END AS categorySource,
  CASE WHEN brand IS NOT NULL THEN 'given' WHEN likely IS NOT NULL THEN 'inferred' ELSE 'default' END AS brandSource
FROM u LEFT JOIN c ON c.categoryId = u.categoryId AND c.place = 1 LEFT JOIN b ON b.productId = u.productId AND b.place = 1"""
