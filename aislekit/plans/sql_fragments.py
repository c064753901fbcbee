"""DuckDB SQL building blocks for the check queries that test the jobs.

Each constant is a comma-separated list of CTE definitions meant to follow
``WITH``. They restate, in plain SQL, the shared rules the Spark jobs use.
"""

# Accepted till lines: per line_order_id the latest received_at row, kept when
# quantity is 1 to 70 and the product exists.
CLEAN_LINES = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_order_id ORDER BY received_at DESC) AS rn
    FROM order_lines) WHERE rn = 1),
clean AS (
  SELECT * FROM latest
  WHERE quantity BETWEEN 1 AND 70 AND product_id IN (SELECT product_id FROM products))
"""

# Shelf life in days, and the tier's period and buffer.
SHELF_LIFE = r"""
shelf_text AS (
  SELECT product_id, shelf_life, lower(regexp_replace(shelf_life, '^\s+|\s+$', '', 'g')) AS t FROM products),
shelf_days AS (
  SELECT product_id, shelf_life,
    CAST(CASE WHEN t = 'indefinite' THEN 1000
         WHEN regexp_matches(t, '^([0-9]+)\s+([a-z]+)$') THEN
           CAST(regexp_extract(t, '^([0-9]+)\s+([a-z]+)$', 1) AS BIGINT) *
           CASE regexp_extract(t, '^([0-9]+)\s+([a-z]+)$', 2)
             WHEN 'day' THEN 1 WHEN 'days' THEN 1 WHEN 'week' THEN 7 WHEN 'weeks' THEN 7
             WHEN 'month' THEN 30 WHEN 'months' THEN 30 WHEN 'year' THEN 365 WHEN 'years' THEN 365
             ELSE 1 END
         END AS INTEGER) AS shelf_life_days
  FROM shelf_text),
shelf AS (
  SELECT product_id, shelf_life_days,
    CASE WHEN shelf_life_days < 6 THEN 3 WHEN shelf_life_days <= 12 THEN 6 WHEN shelf_life_days <= 30 THEN 15
         WHEN shelf_life_days <= 90 THEN 30 ELSE 90 END AS period_days,
    CASE WHEN shelf_life_days < 6 THEN 10 WHEN shelf_life_days <= 12 THEN 8 WHEN shelf_life_days <= 30 THEN 10
         WHEN shelf_life_days <= 90 THEN 12 ELSE 15 END AS buffer_pct
  FROM shelf_days WHERE shelf_life_days IS NOT NULL)
"""

# Restock plan rows per product and period (needs CLEAN_LINES and SHELF_LIFE).
RESTOCK_PLAN = """
sales AS (
  SELECT c.product_id, c.order_datetime, c.quantity, s.period_days, s.buffer_pct
  FROM clean c JOIN shelf s USING (product_id)),
anchors AS (SELECT period_days, min(order_datetime) AS anchor FROM sales GROUP BY period_days),
periods AS (
  SELECT s.product_id, s.period_days, s.buffer_pct, a.anchor, s.quantity,
    ((epoch_us(s.order_datetime) - epoch_us(a.anchor)) // 86400000000) // s.period_days AS k
  FROM sales s JOIN anchors a USING (period_days)),
plan AS (
  SELECT product_id,
    CAST(CAST(anchor AS DATE) + CAST(k * period_days AS INTEGER) AS DATE) AS restock_date,
    CAST(sum(quantity) AS BIGINT) AS sold,
    CAST((sum(quantity) * (100 + buffer_pct) + 99) // 100 AS BIGINT) AS plan_qty,
    CAST(period_days AS INTEGER) AS period_days
  FROM periods GROUP BY product_id, period_days, buffer_pct, anchor, k)
"""

# Holiday calendar over 2024-2026: later year wins, then the greater rule_id.
HOLIDAY_CALENDAR = """
rule_years AS (
  SELECT r.*, y.year, make_date(y.year, r.month, 1) AS first_of_month
  FROM holiday_rules r CROSS JOIN (SELECT unnest([2024, 2025, 2026]) AS year) y),
rule_dates AS (
  SELECT *, CAST(first_of_month + CAST(day - 1 AS INTEGER) AS DATE) AS hday FROM rule_years
  WHERE day BETWEEN 1 AND 31 AND month(CAST(first_of_month + CAST(day - 1 AS INTEGER) AS DATE)) = month),
covered AS (
  SELECT CAST(d AS DATE) AS holiday_date, holiday_name, rule_id, year
  FROM rule_dates, LATERAL unnest(generate_series(CAST(hday - lead_days AS TIMESTAMP), CAST(hday + 3 AS TIMESTAMP), INTERVAL 1 DAY)) t(d)),
holiday_cal AS (
  SELECT holiday_date, arg_max(holiday_name, year * 1000 + rule_id) AS holiday_name,
         CAST(arg_max(rule_id, year * 1000 + rule_id) AS INTEGER) AS rule_id
  FROM covered GROUP BY holiday_date)
"""

# Promotion dates from windows that hold no holiday-calendar date (needs HOLIDAY_CALENDAR).
PROMO_CALENDAR = """
window_dates AS (
  SELECT window_id, CAST(d AS DATE) AS promo_date
  FROM promo_windows, LATERAL unnest(generate_series(CAST(start_date AS TIMESTAMP),
       CAST(start_date + CAST(length_days - 1 AS INTEGER) AS TIMESTAMP), INTERVAL 1 DAY)) t(d)
  WHERE length_days >= 1),
clashing AS (SELECT DISTINCT window_id FROM window_dates w JOIN holiday_cal h ON w.promo_date = h.holiday_date),
promo_cal AS (
  SELECT promo_date, count(*) AS window_count FROM window_dates
  WHERE window_id NOT IN (SELECT window_id FROM clashing) GROUP BY promo_date)
"""

# Per-product markup and discount rates (the repeatable MD5 draw keyed by product).
RATES = """
rates AS (
  SELECT p.product_id, p.subcategory, p.cost_price,
    CAST(round(1.15 * coalesce(r.markup_rate, 1.00), 2) AS DECIMAL(5,2)) AS markup,
    CAST(CASE WHEN r.promo_eligible THEN 0.05 * (1 + floor(4 * ((('0x' || substr(md5('42:promo:' || p.product_id), 1, 8))::BIGINT + 0.5) / 4294967296.0)))
         ELSE 0 END AS DECIMAL(5,2)) AS promo_rate,
    CAST(CASE WHEN r.holiday_eligible THEN 0.10 * (2 + floor(3 * ((('0x' || substr(md5('42:holiday:' || p.product_id), 1, 8))::BIGINT + 0.5) / 4294967296.0)))
         ELSE 0 END AS DECIMAL(5,2)) AS holiday_rate
  FROM products p LEFT JOIN pricing_rules r USING (subcategory))
"""

# Accepted lines with their day rate and member flag (needs CLEAN_LINES, RATES,
# HOLIDAY_CALENDAR and PROMO_CALENDAR).
PRICED_INPUTS = """
priced_in AS (
  SELECT c.line_order_id, CAST(c.order_datetime AS DATE) AS order_date, c.quantity, r.cost_price, r.markup,
    CAST(CASE WHEN h.holiday_date IS NOT NULL THEN r.holiday_rate WHEN p.promo_date IS NOT NULL THEN r.promo_rate
         ELSE 0 END AS DECIMAL(5,2)) AS applied_rate,
    CASE WHEN c.customer_id IN (SELECT customer_id FROM customers WHERE membership = 1) THEN 1 ELSE 0 END AS member
  FROM clean c JOIN rates r USING (product_id)
  LEFT JOIN holiday_cal h ON h.holiday_date = CAST(c.order_datetime AS DATE)
  LEFT JOIN promo_cal p ON p.promo_date = CAST(c.order_datetime AS DATE))
"""
