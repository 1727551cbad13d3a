"""Reference SQL for DuckDB: an independent statement of what the main queries return.

Each constant is a complete query over the raw tables registered as views under their
own names (``sales_messages``, ``expense_messages``, ``employee_messages``,
``region_messages``, ``product_catalog``). Tests run them in DuckDB and compare the
results with the Spark plans. Timestamps come out as naive UTC.
"""

_TS_TEXT = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$'"


def _doc(table: str) -> str:
    """Messages once per (topic, partition, offset), with the payload when it is one JSON object."""
    return f"""
    SELECT * EXCLUDE (t), CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
    FROM (SELECT *, try(decode(value)) AS t, "timestamp" AT TIME ZONE 'UTC' AS broker_time
          FROM {table}
          QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1)"""


def _int(name: str, sql_type: str, doc: str = "j", path: str | None = None) -> str:
    p = path or f"$.{name}"
    return (f"CASE WHEN json_type({doc}, '{p}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract({doc}, '{p}') AS {sql_type}) END AS {name}")


def _str(name: str, doc: str = "j", path: str | None = None) -> str:
    p = path or f"$.{name}"
    return f"CASE WHEN json_type({doc}, '{p}') = 'VARCHAR' THEN json_extract_string({doc}, '{p}') END AS {name}"


def _ts(name: str, doc: str = "j") -> str:
    p = f"$.{name}"
    s = f"json_extract_string({doc}, '{p}')"
    return (f"CASE WHEN json_type({doc}, '{p}') = 'VARCHAR' AND regexp_matches({s}, {_TS_TEXT}) "
            f"THEN TRY_CAST({s} AS TIMESTAMP) END AS {name}")


def _title(expr: str) -> str:
    """Title case: first character of each space-separated word upper-case, the rest lower-case."""
    return (f"array_to_string(list_transform(string_split({expr}, ' '), "
            f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")


SALES_PARSED = f"""
sales_doc AS ({_doc('sales_messages')}),
sales_parsed AS (
  SELECT "partition", "offset", broker_time,
    {_str('event_id')}, {_int('sales_id', 'BIGINT')}, {_int('employee_id', 'BIGINT')},
    {_int('region_id', 'INTEGER')}, {_int('product_id', 'INTEGER')}, {_int('quantity', 'INTEGER')},
    {_int('sales_amount', 'BIGINT')}, {_ts('event_time')}
  FROM sales_doc),
sales_kept AS (
  SELECT * FROM sales_parsed WHERE sales_id IS NULL
  UNION ALL
  SELECT * FROM (SELECT * FROM sales_parsed WHERE sales_id IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY sales_id
                         ORDER BY event_time DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1)),
sales_valid AS (
  SELECT * , CAST(event_time AS DATE) AS event_date FROM sales_kept
  WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL
    AND coalesce(sales_amount > 0, false)),
sales_bad AS (
  SELECT * FROM sales_kept
  WHERE NOT (sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL
             AND coalesce(sales_amount > 0, false)))"""

EXPENSES_PARSED = f"""
exp_doc AS ({_doc('expense_messages')}),
exp_parsed AS (
  SELECT "partition", "offset", broker_time,
    {_int('expense_id', 'BIGINT')}, {_int('employee_id', 'BIGINT')}, {_int('region_id', 'INTEGER')},
    {_str('expense_type')}, {_int('expense_amount', 'BIGINT')}, {_ts('event_time')}
  FROM exp_doc),
exp_kept AS (
  SELECT * REPLACE ({_title("trim(expense_type, ' ')")} AS expense_type) FROM (
    SELECT * FROM exp_parsed WHERE expense_id IS NULL
    UNION ALL
    SELECT * FROM (SELECT * FROM exp_parsed WHERE expense_id IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY expense_id
                           ORDER BY event_time DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1))),
exp_valid AS (
  SELECT *, CAST(event_time AS DATE) AS event_date FROM exp_kept
  WHERE expense_id IS NOT NULL AND region_id IS NOT NULL AND coalesce(expense_amount > 0, false)),
exp_bad AS (
  SELECT * FROM exp_kept
  WHERE NOT (expense_id IS NOT NULL AND region_id IS NOT NULL AND coalesce(expense_amount > 0, false)))"""

REGIONS = f"""
region_doc AS ({_doc('region_messages')}),
region_parsed AS (
  SELECT "partition", "offset", {_int('region_id', 'INTEGER')}, {_str('region_name')}, {_ts('event_time')}
  FROM region_doc),
regions AS (
  SELECT region_id, {_title('region_name')} AS city FROM region_parsed WHERE region_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region_id
          ORDER BY event_time DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1)"""

_WEEK_OF_MONTH = "CAST((day(d) - 1 + isodow(date_trunc('month', d)) - 1) // 7 + 1 AS INTEGER)"

CLEAN_SALES_SQL = f"""
WITH {SALES_PARSED}
SELECT sales_id, employee_id, region_id, product_id, quantity, sales_amount, event_time, event_date,
       dayname(event_date) AS day, {_WEEK_OF_MONTH.replace('d)', 'event_date)')} AS week_of_month
FROM sales_valid"""

QUARANTINE_SALES_SQL = f"""
WITH {SALES_PARSED}
SELECT "partition", "offset", sales_id, employee_id, region_id, product_id, quantity, sales_amount, event_time,
  list_filter([CASE WHEN sales_id IS NULL THEN 'null_sales_id' END,
               CASE WHEN employee_id IS NULL THEN 'null_employee_id' END,
               CASE WHEN region_id IS NULL THEN 'null_region_id' END,
               CASE WHEN NOT coalesce(sales_amount > 0, false) THEN 'non_positive_amount' END],
              lambda x: x IS NOT NULL) AS failed_rules
FROM sales_bad"""

CLEAN_EXPENSES_SQL = f"""
WITH {EXPENSES_PARSED}
SELECT expense_id, employee_id, region_id, expense_type, expense_amount, event_time, event_date,
       dayname(event_date) AS day, {_WEEK_OF_MONTH.replace('d)', 'event_date)')} AS week_of_month
FROM exp_valid"""

QUARANTINE_EXPENSES_SQL = f"""
WITH {EXPENSES_PARSED}
SELECT "partition", "offset", expense_id, employee_id, region_id, expense_type, expense_amount, event_time,
  list_filter([CASE WHEN expense_id IS NULL THEN 'null_expense_id' END,
               CASE WHEN region_id IS NULL THEN 'null_region_id' END,
               CASE WHEN NOT coalesce(expense_amount > 0, false) THEN 'non_positive_amount' END],
              lambda x: x IS NOT NULL) AS failed_rules
FROM exp_bad"""

REGION_DIMENSION_SQL = f"""
WITH {REGIONS}
SELECT region_id, city FROM regions"""


def _margin(r: str, p: str) -> str:
    """Exact half-away-from-zero rounding of 100 * p / r to 2 places (r >= 0)."""
    return (f"CASE WHEN {r} = 0 THEN 0.0 ELSE sign({p}) * ((20000 * abs(CAST({p} AS HUGEINT)) + {r}) "
            f"// (2 * CAST({r} AS HUGEINT))) / 100.0 END")


def _profit_windows(unit: str, delay: str) -> str:
    return f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED}, {REGIONS},
ledger AS (
  SELECT region_id, event_time, sales_amount AS rev, 0 AS exp FROM sales_valid WHERE event_time IS NOT NULL
  UNION ALL
  SELECT region_id, event_time, 0, expense_amount FROM exp_valid WHERE event_time IS NOT NULL),
agg AS (
  SELECT date_trunc('{unit}', event_time) AS window_start, region_id,
         CAST(sum(rev) AS BIGINT) AS total_revenue, CAST(sum(exp) AS BIGINT) AS total_expenses
  FROM ledger GROUP BY ALL)
SELECT CAST(window_start AS DATE) AS date, window_start, window_start + INTERVAL 1 {unit} AS window_end, city,
       total_revenue, total_expenses, total_revenue - total_expenses AS profit,
       {_margin('total_revenue', 'total_revenue - total_expenses')} AS profit_margin
FROM agg JOIN regions USING (region_id)
WHERE window_start + INTERVAL 1 {unit} <= (SELECT max(event_time) FROM ledger) - INTERVAL {delay}"""


HOURLY_PROFIT_SUMMARY_SQL = _profit_windows("hour", "2 hours")
DAILY_PROFIT_SUMMARY_SQL = _profit_windows("day", "12 hours")

HOURLY_EXPENSE_SUMMARY_SQL = f"""
WITH {EXPENSES_PARSED}, {REGIONS},
e AS (SELECT * FROM exp_valid WHERE event_time IS NOT NULL),
agg AS (SELECT date_trunc('hour', event_time) AS window_start, region_id, count(*) AS total_expenses,
               CAST(sum(expense_amount) AS BIGINT) AS total_spend FROM e GROUP BY ALL)
SELECT CAST(window_start AS DATE) AS date, window_start, window_start + INTERVAL 1 HOUR AS window_end, city,
       total_expenses, total_spend, total_spend / total_expenses AS avg_expense_per_event
FROM agg JOIN regions USING (region_id)
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM e) - INTERVAL 2 HOURS"""

WEEKLY_PROFIT_HISTORY_SQL = f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED}, {REGIONS},
ledger AS (
  SELECT region_id, event_date, sales_amount AS rev, 0 AS exp FROM sales_valid WHERE event_date IS NOT NULL
  UNION ALL
  SELECT region_id, event_date, 0, expense_amount FROM exp_valid WHERE event_date IS NOT NULL),
agg AS (SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start_date, region_id,
               CAST(sum(rev) AS BIGINT) AS total_revenue, CAST(sum(exp) AS BIGINT) AS total_expenses
        FROM ledger GROUP BY ALL)
SELECT week_start_date, city, total_revenue, total_expenses, total_revenue - total_expenses AS profit,
       {_margin('total_revenue', 'total_revenue - total_expenses')} AS profit_margin
FROM agg JOIN regions USING (region_id)"""

EMPLOYEE_LEADERBOARD_SQL = f"""
WITH {SALES_PARSED},
per AS (SELECT event_date, employee_id, CAST(sum(sales_amount) AS BIGINT) AS revenue, count(*) AS orders
        FROM sales_valid WHERE event_date IS NOT NULL GROUP BY ALL)
SELECT event_date, CAST(rank AS INTEGER) AS rank, employee_id, revenue, orders FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY revenue DESC, employee_id) AS rank FROM per)
WHERE rank <= 10"""

SELLER_CONCENTRATION_SQL = f"""
WITH {SALES_PARSED},
per AS (SELECT event_date, region_id, employee_id, sum(sales_amount) AS rev
        FROM sales_valid WHERE event_date IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM per QUALIFY row_number() OVER (PARTITION BY event_date, region_id
                                                     ORDER BY rev DESC, employee_id) = 1),
tot AS (SELECT event_date, region_id, count(*) AS sellers, CAST(sum(rev) AS BIGINT) AS revenue FROM per GROUP BY ALL)
SELECT tot.event_date, tot.region_id, sellers, revenue, top.employee_id AS top_employee_id,
       CASE WHEN revenue <> 0 THEN CAST(top.rev AS DOUBLE) / revenue END AS top_share
FROM tot JOIN top USING (event_date, region_id)"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH {SALES_PARSED}
SELECT event_date, c.category, count(*) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM sales_valid s LEFT JOIN product_catalog c USING (product_id)
WHERE event_date IS NOT NULL GROUP BY ALL"""

LINE_PRICING_CHECK_SQL = f"""
WITH {SALES_PARSED},
j AS (SELECT s.*, CAST(c.unit_price AS BIGINT) AS unit_price FROM sales_valid s
      LEFT JOIN product_catalog c USING (product_id)
      WHERE s.product_id IS NOT NULL AND s.quantity IS NOT NULL)
SELECT sales_id, product_id, quantity, unit_price,
       CASE WHEN unit_price IS NOT NULL THEN unit_price * quantity END AS expected_amount, sales_amount,
       CASE WHEN unit_price IS NOT NULL THEN sales_amount - unit_price * quantity END AS difference,
       CASE WHEN unit_price IS NULL THEN 'unknown_product' ELSE 'mismatch' END AS status
FROM j WHERE unit_price IS NULL OR sales_amount <> unit_price * quantity"""

REGIONAL_COST_SQL = f"""
WITH {EXPENSES_PARSED},
m AS (SELECT *, CASE region_id WHEN 1 THEN 0.85 WHEN 2 THEN 1.15 WHEN 3 THEN 1.20 WHEN 4 THEN 1.10
                               WHEN 5 THEN 0.90 WHEN 6 THEN 0.80 ELSE 1.0 END::DECIMAL(10, 4) AS rate FROM exp_valid)
SELECT expense_id, region_id, expense_amount, CAST(rate AS DOUBLE) AS multiplier,
       CAST(trunc(CAST(expense_amount AS DECIMAL(28, 0)) * rate) AS BIGINT) AS adjusted_amount
FROM m"""

EXPENSE_CATEGORIES_SQL = f"""
WITH {EXPENSES_PARSED}
SELECT expense_type,
       CASE expense_type WHEN 'Bonus' THEN 'Commission' WHEN 'Infra' THEN 'Infrastructure'
            WHEN 'Support' THEN 'Customer Support' ELSE expense_type END AS category,
       count(*) AS expenses, CAST(sum(expense_amount) AS BIGINT) AS spend
FROM exp_valid GROUP BY ALL"""

REFUNDS_BY_REGION_SQL = f"""
WITH {SALES_PARSED}
SELECT CAST(event_time AS DATE) AS event_date, region_id, count(*) AS refunds,
       CAST(sum(-sales_amount) AS BIGINT) AS refund_total
FROM sales_bad WHERE sales_amount < 0 GROUP BY ALL"""

WEEK_OF_MONTH_SQL = f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED},
dates AS (SELECT DISTINCT event_date AS d FROM (SELECT event_date FROM sales_valid UNION ALL
                                               SELECT event_date FROM exp_valid) WHERE event_date IS NOT NULL)
SELECT d AS event_date, dayname(d) AS day, {_WEEK_OF_MONTH} AS week_of_month,
       CAST(weekofyear(d) - weekofyear(d - (day(d) + 1) * INTERVAL 1 DAY) + 1 AS INTEGER) AS week_of_month_legacy
FROM dates"""

OFFSET_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM sales_messages UNION ALL
    SELECT topic, "partition", "offset" FROM expense_messages UNION ALL
    SELECT topic, "partition", "offset" FROM employee_messages UNION ALL
    SELECT topic, "partition", "offset" FROM region_messages)),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS missing_count
FROM n WHERE nxt - "offset" > 1"""

FEED_VOLUME_HOURLY_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", key, value FROM sales_messages UNION ALL
  SELECT topic, "partition", "offset", "timestamp", key, value FROM expense_messages UNION ALL
  SELECT topic, "partition", "offset", "timestamp", key, value FROM employee_messages UNION ALL
  SELECT topic, "partition", "offset", "timestamp", key, value FROM region_messages),
per AS (SELECT topic, "partition", "offset", count(*) AS copies,
               date_trunc('hour', min("timestamp" AT TIME ZONE 'UTC')) AS hour_start,
               max(CASE WHEN key IS NULL THEN 1 ELSE 0 END) AS keyless,
               max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_value
        FROM m GROUP BY ALL)
SELECT topic, hour_start, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS messages,
       CAST(sum(copies) - count(*) AS BIGINT) AS replayed, CAST(sum(keyless) AS BIGINT) AS keyless,
       CAST(sum(null_value) AS BIGINT) AS null_values
FROM per GROUP BY ALL"""

ORPHAN_REGION_FACTS_SQL = f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED}, {REGIONS},
f AS (SELECT 'sales' AS feed, region_id, sales_amount AS amount, event_time FROM sales_valid UNION ALL
      SELECT 'expenses', region_id, expense_amount, event_time FROM exp_valid)
SELECT feed, region_id, count(*) AS rows, CAST(sum(amount) AS BIGINT) AS amount,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM f WHERE region_id NOT IN (SELECT region_id FROM regions) GROUP BY ALL"""

EMPLOYEE_COST_VS_REVENUE_SQL = f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED},
s AS (SELECT employee_id, count(*) AS orders, sum(sales_amount) AS revenue FROM sales_valid
      WHERE employee_id IS NOT NULL GROUP BY ALL),
e AS (SELECT employee_id, count(*) AS expense_lines, sum(expense_amount) AS expenses FROM exp_valid
      WHERE employee_id IS NOT NULL GROUP BY ALL)
SELECT employee_id, coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue,
       coalesce(expense_lines, 0) AS expense_lines, CAST(coalesce(expenses, 0) AS BIGINT) AS expenses,
       CASE WHEN coalesce(revenue, 0) <> 0 THEN CAST(coalesce(expenses, 0) AS DOUBLE) / revenue END AS cost_ratio
FROM s FULL JOIN e USING (employee_id)"""


def _date(name: str, path: str, doc: str = "j") -> str:
    t = f"json_extract_string({doc}, '{path}')"
    return (f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' AND regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
            f"THEN TRY_CAST({t} AS DATE) END AS {name}")


def _image(side: str) -> str:
    return ", ".join([
        _str(f"{side}_employee_name", path=f"$.{side}.employee_name"), _str(f"{side}_role", path=f"$.{side}.role"),
        _str(f"{side}_department", path=f"$.{side}.department"),
        _int(f"{side}_region_id", "INTEGER", path=f"$.{side}.region_id"),
        _date(f"{side}_joining_date", f"$.{side}.joining_date"),
        _int(f"{side}_salary", "BIGINT", path=f"$.{side}.salary")])


CHANGES = f"""
emp_doc AS ({_doc('employee_messages')}),
emp_flat AS (
  SELECT "partition", "offset", broker_time, {_str('event_id')}, {_int('employee_id', 'BIGINT')},
         {_image('before')}, {_image('after')}, {_str('operation')}, {_ts('event_time')}, j AS emp_flat_j
  FROM emp_doc WHERE j IS NOT NULL),
changes AS (
  SELECT * FROM emp_flat
  WHERE employee_id IS NOT NULL AND event_time IS NOT NULL AND operation IN ('I', 'U', 'D')
  QUALIFY row_number() OVER (PARTITION BY employee_id, event_time, operation ORDER BY "offset", "partition") = 1),
history AS (
  SELECT sha256(CAST(employee_id AS VARCHAR) || '||' || CAST(event_time AS VARCHAR) || '||' || operation) AS surrogate_key,
         employee_id, after_employee_name AS employee_name, after_role AS role, after_department AS department,
         after_region_id AS region_id, after_joining_date AS joining_date, after_salary AS salary,
         CAST(event_time AS DATE) AS start_date, CAST(next_time AS DATE) AS end_date,
         next_time IS NULL AS is_curr, coalesce(next_op = 'D', false) AS is_del
  FROM (SELECT *, lead(event_time) OVER w AS next_time, lead(operation) OVER w AS next_op
        FROM changes WINDOW w AS (PARTITION BY employee_id ORDER BY event_time, "offset"))
  WHERE operation IN ('I', 'U')),
active AS (SELECT * FROM history WHERE is_curr AND NOT is_del)"""

EMPLOYEE_HISTORY_SQL = f"""
WITH {CHANGES}
SELECT * FROM history"""

CURRENT_EMPLOYEES_SQL = f"""
WITH {CHANGES}
SELECT employee_id, employee_name, role, department, region_id, joining_date, salary FROM active"""

HEADCOUNT_BY_DEPARTMENT_SQL = f"""
WITH {CHANGES}
SELECT department, region_id, count(*) AS headcount, CAST(coalesce(sum(salary), 0) AS BIGINT) AS total_salary
FROM active GROUP BY ALL"""

DISTINCT_EMPLOYEES_SQL = f"""
WITH {CHANGES}
SELECT employee_id, count(*) AS versions, bool_or(is_del) AS ever_deleted, bool_or(is_curr AND NOT is_del) AS active,
       min(start_date) AS first_start
FROM history GROUP BY ALL"""

EMPLOYEE_SNAPSHOT_ASOF_SQL = f"""
WITH {CHANGES}
SELECT employee_id, employee_name, role, department, region_id, joining_date, salary, start_date FROM history
WHERE start_date <= DATE '2025-12-31' AND (end_date IS NULL OR DATE '2025-12-31' < end_date)"""

PAYROLL_RUN_SQL = f"""
WITH {CHANGES},
v AS (SELECT *, CAST(trunc(coalesce(salary, 80000) / 12) AS BIGINT) AS monthly_salary,
             CASE region_id WHEN 1 THEN 0.85 WHEN 2 THEN 1.15 WHEN 3 THEN 1.20 WHEN 4 THEN 1.10
                            WHEN 5 THEN 0.90 WHEN 6 THEN 0.80 ELSE 1.0 END::DECIMAL(10, 4) AS rate
      FROM history WHERE start_date <= DATE '2025-12-30' AND (end_date IS NULL OR DATE '2025-12-30' < end_date))
SELECT DATE '2025-12-30' AS pay_date, employee_id, region_id, monthly_salary,
       CAST(trunc(CAST(monthly_salary AS DECIMAL(28, 0)) * rate) AS BIGINT) AS payroll_amount
FROM v"""

SALARY_BAND_CHECK_SQL = f"""
WITH {CHANGES},
b AS (SELECT employee_id, role, salary,
             CASE WHEN contains(lower(role), 'associate') THEN 50 WHEN contains(lower(role), 'manager') THEN 140
                  WHEN contains(lower(role), 'senior') THEN 110 WHEN contains(lower(role), 'lead') THEN 110
                  WHEN contains(lower(role), 'coordinator') THEN 75 WHEN contains(lower(role), 'executive') THEN 70
                  WHEN contains(lower(role), 'specialist') THEN 80 ELSE 60 END * 1000 AS band_min,
             CASE WHEN contains(lower(role), 'associate') THEN 80 WHEN contains(lower(role), 'manager') THEN 200
                  WHEN contains(lower(role), 'senior') THEN 160 WHEN contains(lower(role), 'lead') THEN 160
                  WHEN contains(lower(role), 'coordinator') THEN 105 WHEN contains(lower(role), 'executive') THEN 110
                  WHEN contains(lower(role), 'specialist') THEN 120 ELSE 100 END * 1000 AS band_max
      FROM active)
SELECT employee_id, role, salary, CAST(band_min AS BIGINT) AS band_min, CAST(band_max AS BIGINT) AS band_max,
       salary BETWEEN band_min AND band_max AS in_band
FROM b"""

EMPLOYEE_CHANGE_AUDIT_SQL = f"""
WITH {CHANGES}
SELECT employee_id, event_time, event_id,
       CASE WHEN before_region_id IS DISTINCT FROM after_region_id THEN 'transfer'
            WHEN before_role IS DISTINCT FROM after_role THEN 'role_change'
            WHEN before_salary IS DISTINCT FROM after_salary THEN 'raise' ELSE 'no_op' END AS change_type,
       (before_employee_name IS DISTINCT FROM after_employee_name OR before_department IS DISTINCT FROM after_department
        OR before_joining_date IS DISTINCT FROM after_joining_date) AS immutable_changed,
       coalesce(after_salary > 250000, false) AS over_cap,
       after_salary - before_salary AS salary_change
FROM changes WHERE operation = 'U'"""

TRANSFER_FLOWS_SQL = f"""
WITH {CHANGES}
SELECT before_region_id AS from_region_id, after_region_id AS to_region_id, count(*) AS transfers,
       count(DISTINCT employee_id) AS employees
FROM changes WHERE operation = 'U' AND before_region_id IS NOT NULL AND after_region_id IS NOT NULL
  AND before_region_id <> after_region_id
GROUP BY ALL"""

MONTHLY_ATTRITION_SQL = f"""
WITH {CHANGES},
j AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, after_department AS department FROM changes
      WHERE operation = 'I'
      QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY event_time, "offset", "partition") = 1),
l AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, before_department AS department FROM changes
      WHERE operation = 'D'),
u AS (SELECT month, department, 1 AS j, 0 AS l FROM j UNION ALL SELECT month, department, 0, 1 FROM l)
SELECT month, department, CAST(sum(j) AS BIGINT) AS joiners, CAST(sum(l) AS BIGINT) AS leavers FROM u GROUP BY ALL"""

SALES_BY_DEPARTMENT_ASOF_SQL = f"""
WITH {SALES_PARSED}, {CHANGES}
SELECT s.event_date, h.department, count(*) AS orders, CAST(sum(s.sales_amount) AS BIGINT) AS revenue
FROM sales_valid s LEFT JOIN history h
  ON s.employee_id = h.employee_id AND h.start_date <= s.event_date AND (h.end_date IS NULL OR s.event_date < h.end_date)
WHERE s.event_date IS NOT NULL
GROUP BY ALL"""

TOP_PRODUCTS_BY_REGION_SQL = f"""
WITH {SALES_PARSED},
per AS (SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start_date, region_id, product_id,
               CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS revenue
        FROM sales_valid WHERE event_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start_date, region_id
                                   ORDER BY units DESC, revenue DESC, product_id) AS rank FROM per)
SELECT week_start_date, region_id, CAST(rank AS INTEGER) AS rank, product_id, c.product_name, units, revenue
FROM r LEFT JOIN product_catalog c USING (product_id) WHERE rank <= 5"""

REGION_REVENUE_SHARE_SQL = f"""
WITH {SALES_PARSED}, {REGIONS},
per AS (SELECT event_date, city, CAST(sum(sales_amount) AS BIGINT) AS revenue
        FROM sales_valid JOIN regions USING (region_id) WHERE event_date IS NOT NULL GROUP BY ALL)
SELECT event_date, city, revenue, revenue / sum(revenue) OVER (PARTITION BY event_date) AS share FROM per"""

QUARANTINE_REASONS_SQL = f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED},
r AS (
  SELECT 'sales' AS feed, CAST(event_time AS DATE) AS event_date, unnest(list_filter([
           CASE WHEN sales_id IS NULL THEN 'null_sales_id' END,
           CASE WHEN employee_id IS NULL THEN 'null_employee_id' END,
           CASE WHEN region_id IS NULL THEN 'null_region_id' END,
           CASE WHEN NOT coalesce(sales_amount > 0, false) THEN 'non_positive_amount' END],
         lambda x: x IS NOT NULL)) AS rule FROM sales_bad
  UNION ALL
  SELECT 'expenses', CAST(event_time AS DATE), unnest(list_filter([
           CASE WHEN expense_id IS NULL THEN 'null_expense_id' END,
           CASE WHEN region_id IS NULL THEN 'null_region_id' END,
           CASE WHEN NOT coalesce(expense_amount > 0, false) THEN 'non_positive_amount' END],
         lambda x: x IS NOT NULL)) FROM exp_bad)
SELECT feed, event_date, rule, count(*) AS rows FROM r GROUP BY ALL"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED},
l AS (SELECT 'sales' AS feed, event_time, broker_time FROM sales_parsed WHERE event_time IS NOT NULL
      UNION ALL SELECT 'expenses', event_time, broker_time FROM exp_parsed WHERE event_time IS NOT NULL),
s AS (SELECT feed, CAST(event_time AS DATE) AS event_date,
             epoch_us(broker_time) - epoch_us(event_time) AS lag_us FROM l)
SELECT feed, event_date, count(*) AS messages,
       count(*) FILTER (WHERE lag_us > 300000000) AS late_5m,
       count(*) FILTER (WHERE lag_us > 7200000000) AS late_2h,
       count(*) FILTER (WHERE lag_us > 43200000000) AS late_12h,
       CAST(floor(max(lag_us) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM s GROUP BY ALL"""

DUPLICATE_SALES_REPORT_SQL = f"""
WITH {SALES_PARSED}
SELECT sales_id, count(*) AS copies,
       count(DISTINCT (event_id, employee_id, region_id, product_id, quantity, sales_amount, event_time)) AS variants,
       count(DISTINCT (event_id, employee_id, region_id, product_id, quantity, sales_amount, event_time)) > 1
         AS conflicting,
       min("partition") AS "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       max(sales_amount) - min(sales_amount) AS amount_spread
FROM sales_parsed WHERE sales_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

EXPENSE_BY_CATEGORY_DAILY_SQL = f"""
WITH {EXPENSES_PARSED}
SELECT event_date, region_id,
       CASE expense_type WHEN 'Bonus' THEN 'Commission' WHEN 'Infra' THEN 'Infrastructure'
            WHEN 'Support' THEN 'Customer Support' ELSE expense_type END AS category,
       count(*) AS expenses, CAST(sum(expense_amount) AS BIGINT) AS spend, count(DISTINCT employee_id) AS employees
FROM exp_valid WHERE event_date IS NOT NULL GROUP BY ALL"""

SEASON_WEIGHTS_SQL = f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED},
u AS (SELECT event_date, sales_amount AS r, 0 AS l FROM sales_valid WHERE event_date IS NOT NULL
      UNION ALL SELECT event_date, 0, CASE WHEN expense_type = 'Logistics' THEN expense_amount ELSE 0 END
      FROM exp_valid WHERE event_date IS NOT NULL),
d AS (SELECT event_date, CAST(sum(r) AS BIGINT) AS revenue, CAST(sum(l) AS BIGINT) AS logistics_spend,
             month(event_date) * 100 + day(event_date) AS md FROM u GROUP BY event_date)
SELECT event_date,
  CASE WHEN md BETWEEN 1015 AND 1115 THEN 2.5 WHEN md >= 1226 OR md <= 105 THEN 2.2 WHEN md BETWEEN 123 AND 126 THEN 1.8
       WHEN md BETWEEN 310 AND 315 THEN 1.6 WHEN md BETWEEN 813 AND 815 THEN 2.0 WHEN md BETWEEN 920 AND 1010 THEN 2.3
       ELSE 1.0 END::DOUBLE AS demand_weight,
  CASE WHEN md BETWEEN 1015 AND 1115 THEN 2.2 WHEN md >= 1226 OR md <= 105 THEN 1.9 WHEN md BETWEEN 123 AND 126 THEN 1.0
       WHEN md BETWEEN 310 AND 315 THEN 1.0 WHEN md BETWEEN 813 AND 815 THEN 1.6 WHEN md BETWEEN 920 AND 1010 THEN 2.0
       ELSE 1.0 END::DOUBLE AS logistics_weight,
  revenue, logistics_spend
FROM d"""



def _run_watermarks(rows: str, delay: str) -> str:
    """CTEs ``runs``/``wm``: each run's watermark (max event time of earlier runs minus the delay)."""
    return f"""
runs AS (SELECT run, max(event_time) AS m FROM {rows} GROUP BY run),
wm AS (SELECT run, max(m) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL {delay} AS watermark FROM runs)"""


HOURLY_SALES_BY_RUN_SQL = f"""
WITH {SALES_PARSED}, {REGIONS},
s AS (SELECT *, date_trunc('hour', broker_time) AS run FROM sales_valid WHERE event_time IS NOT NULL),
{_run_watermarks('s', '2 HOURS')},
c AS (SELECT s.* FROM s JOIN wm USING (run) WHERE watermark IS NULL OR event_time >= watermark),
agg AS (SELECT date_trunc('hour', event_time) AS window_start, region_id, count(*) AS total_orders,
               CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold,
               CAST(sum(sales_amount) AS BIGINT) AS total_revenue, avg(quantity) AS avg_uts_per_order
        FROM c GROUP BY ALL)
SELECT CAST(window_start AS DATE) AS date, window_start, window_start + INTERVAL 1 HOUR AS window_end, city,
       total_orders, total_units_sold, total_revenue, total_revenue / total_orders AS aov, avg_uts_per_order
FROM agg JOIN regions USING (region_id)
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM s) - INTERVAL 2 HOURS"""

LATE_SALES_EXCLUDED_SQL = f"""
WITH {SALES_PARSED},
s AS (SELECT *, date_trunc('hour', broker_time) AS run FROM sales_valid WHERE event_time IS NOT NULL),
{_run_watermarks('s', '2 HOURS')}
SELECT sales_id, region_id, sales_amount, event_time, run AS run_hour, watermark,
       CAST(floor((epoch_us(watermark) - epoch_us(event_time)) / 1000000) AS BIGINT) AS behind_seconds
FROM s JOIN wm USING (run) WHERE event_time < watermark"""

HOURLY_EXPENSE_BY_RUN_SQL = f"""
WITH {EXPENSES_PARSED}, {REGIONS},
e AS (SELECT *, date_trunc('hour', broker_time) AS run FROM exp_valid WHERE event_time IS NOT NULL),
{_run_watermarks('e', '2 HOURS')},
c AS (SELECT e.* FROM e JOIN wm USING (run) WHERE watermark IS NULL OR event_time >= watermark),
agg AS (SELECT date_trunc('hour', event_time) AS window_start, region_id, count(*) AS total_expenses,
               CAST(sum(expense_amount) AS BIGINT) AS total_spend FROM c GROUP BY ALL)
SELECT CAST(window_start AS DATE) AS date, window_start, window_start + INTERVAL 1 HOUR AS window_end, city,
       total_expenses, total_spend, total_spend / total_expenses AS avg_expense_per_event
FROM agg JOIN regions USING (region_id)
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM e) - INTERVAL 2 HOURS"""


def _profit_by_run(unit: str, delay: str) -> str:
    return f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED}, {REGIONS},
l AS (SELECT region_id, event_time, date_trunc('hour', broker_time) AS run, sales_amount AS rev, 0 AS exp
      FROM sales_valid WHERE event_time IS NOT NULL
      UNION ALL
      SELECT region_id, event_time, date_trunc('hour', broker_time), 0, expense_amount
      FROM exp_valid WHERE event_time IS NOT NULL),
{_run_watermarks('l', delay)},
c AS (SELECT l.*, date_trunc('{unit}', event_time) AS window_start FROM l JOIN wm USING (run)
      WHERE watermark IS NULL OR date_trunc('{unit}', event_time) + INTERVAL 1 {unit} > watermark),
agg AS (SELECT window_start, region_id, CAST(sum(rev) AS BIGINT) AS total_revenue,
               CAST(sum(exp) AS BIGINT) AS total_expenses FROM c GROUP BY ALL)
SELECT CAST(window_start AS DATE) AS date, window_start, window_start + INTERVAL 1 {unit} AS window_end, city,
       total_revenue, total_expenses, total_revenue - total_expenses AS profit,
       {_margin('total_revenue', 'total_revenue - total_expenses')} AS profit_margin
FROM agg JOIN regions USING (region_id)
WHERE window_start + INTERVAL 1 {unit} <= (SELECT max(event_time) FROM l) - INTERVAL {delay}"""


HOURLY_PROFIT_BY_RUN_SQL = _profit_by_run("hour", "2 hours")
DAILY_PROFIT_BY_RUN_SQL = _profit_by_run("day", "12 hours")

SALES_BATCH_AUDIT_SQL = f"""
WITH {SALES_PARSED},
inc AS (SELECT date_trunc('hour', broker_time) AS run_hour, count(*) AS incoming_records,
               count(*) FILTER (WHERE sales_id IS NULL) AS null_sales_id,
               count(*) FILTER (WHERE employee_id IS NULL) AS null_employee_id,
               count(*) FILTER (WHERE region_id IS NULL) AS null_region_id,
               count(*) FILTER (WHERE sales_amount < 0) AS negative_sales_amount
        FROM sales_parsed GROUP BY ALL),
o AS (SELECT date_trunc('hour', broker_time) AS run_hour, count(*) AS output_records FROM sales_valid GROUP BY ALL),
q AS (SELECT date_trunc('hour', broker_time) AS run_hour, count(*) AS quarantined_records FROM sales_bad GROUP BY ALL)
SELECT run_hour, incoming_records, null_sales_id, null_employee_id, null_region_id, negative_sales_amount,
       coalesce(output_records, 0) AS output_records, coalesce(quarantined_records, 0) AS quarantined_records,
       'success' AS status
FROM inc LEFT JOIN o USING (run_hour) LEFT JOIN q USING (run_hour)"""

EXPENSE_BATCH_AUDIT_SQL = f"""
WITH {EXPENSES_PARSED},
inc AS (SELECT date_trunc('hour', broker_time) AS run_hour, count(*) AS incoming_records,
               count(*) FILTER (WHERE expense_id IS NULL) AS null_expense_id,
               count(*) FILTER (WHERE region_id IS NULL) AS null_region_id,
               count(*) FILTER (WHERE expense_amount IS NULL) AS null_expense_amount,
               count(*) FILTER (WHERE expense_amount < 0) AS negative_expense_amount
        FROM exp_parsed GROUP BY ALL),
o AS (SELECT date_trunc('hour', broker_time) AS run_hour, count(*) AS output_records FROM exp_valid GROUP BY ALL),
q AS (SELECT date_trunc('hour', broker_time) AS run_hour, count(*) AS quarantined_records FROM exp_bad GROUP BY ALL)
SELECT run_hour, incoming_records, null_expense_id, null_region_id, null_expense_amount, negative_expense_amount,
       coalesce(output_records, 0) AS output_records, coalesce(quarantined_records, 0) AS quarantined_records,
       'success' AS status
FROM inc LEFT JOIN o USING (run_hour) LEFT JOIN q USING (run_hour)"""


def _week_profit(start: str, end: str, start_expr: str) -> str:
    return f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED}, {REGIONS},
l AS (SELECT region_id, event_date, sales_amount AS rev, 0 AS exp FROM sales_valid
      UNION ALL SELECT region_id, event_date, 0, expense_amount FROM exp_valid),
agg AS (SELECT region_id, CAST(sum(rev) AS BIGINT) AS total_revenue, CAST(sum(exp) AS BIGINT) AS total_expenses
        FROM l WHERE event_date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY ALL)
SELECT {start_expr} AS week_start_date, city, total_revenue, total_expenses, total_revenue - total_expenses AS profit,
       {_margin('total_revenue', 'total_revenue - total_expenses')} AS profit_margin
FROM agg JOIN regions USING (region_id)"""


# As of 2026-01-14 (a Wednesday): its week starts 2026-01-12, the week before on 2026-01-05.
WEEK_TO_DATE_PROFIT_SQL = _week_profit("2026-01-12", "2026-01-14", "TIMESTAMP '2026-01-12 00:00:00'")
PREVIOUS_WEEK_PROFIT_SQL = _week_profit("2026-01-05", "2026-01-11", "DATE '2026-01-05'")

TRADING_CALENDAR_FLAGS_SQL = f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED},
u AS (SELECT date_trunc('hour', event_time) AS h, 1 AS o, 0 AS e FROM sales_valid WHERE event_time IS NOT NULL
      UNION ALL SELECT date_trunc('hour', event_time), 0, 1 FROM exp_valid WHERE event_time IS NOT NULL),
a AS (SELECT h, CAST(sum(o) AS BIGINT) AS orders, CAST(sum(e) AS BIGINT) AS expenses FROM u GROUP BY h),
f AS (SELECT *, hour(h) BETWEEN 9 AND 17 AS is_daytime, isodow(h) >= 6 AS is_weekend,
             day(h) BETWEEN 1 AND 5 AS is_salary_period, day(h) = 30 AS is_payroll_day,
             CASE WHEN hour(h) BETWEEN 10 AND 15 THEN 1.0 WHEN hour(h) IN (9, 16, 17) THEN 0.8
                  WHEN hour(h) BETWEEN 18 AND 21 THEN 0.9 ELSE 0.2 END::DOUBLE AS hour_weight FROM a)
SELECT h AS hour_start, is_daytime, is_weekend, is_salary_period, is_payroll_day, hour_weight,
       hour_weight * CASE WHEN is_weekend THEN 1.3 ELSE 1.0 END * CASE WHEN is_salary_period THEN 1.4 ELSE 1.0 END
         AS sales_weight,
       CASE WHEN is_daytime THEN 1.0 ELSE 0.5 END * CASE WHEN is_weekend THEN 0.9 ELSE 1.0 END AS expense_weight,
       orders, expenses
FROM f"""

PAYROLL_VS_BOOKED_SALARY_SQL = f"""
WITH {EXPENSES_PARSED}, {CHANGES},
sal AS (SELECT * FROM exp_valid WHERE expense_type = 'Salary'),
days AS (SELECT DISTINCT event_date AS pay_date FROM sal WHERE event_date IS NOT NULL),
due AS (SELECT d.pay_date, h.employee_id,
               CAST(trunc(CAST(CAST(trunc(coalesce(h.salary, 80000) / 12) AS BIGINT) AS DECIMAL(28, 0))
                    * CASE h.region_id WHEN 1 THEN 0.85 WHEN 2 THEN 1.15 WHEN 3 THEN 1.20 WHEN 4 THEN 1.10
                                       WHEN 5 THEN 0.90 WHEN 6 THEN 0.80 ELSE 1.0 END::DECIMAL(10, 4)) AS BIGINT)
                 AS expected_amount
        FROM days d JOIN history h ON h.start_date <= d.pay_date AND (h.end_date IS NULL OR d.pay_date < h.end_date)),
booked AS (SELECT event_date AS pay_date, employee_id, CAST(sum(expense_amount) AS BIGINT) AS booked_amount,
                  count(*) AS lines FROM sal GROUP BY ALL)
SELECT coalesce(d.pay_date, b.pay_date) AS pay_date, coalesce(d.employee_id, b.employee_id) AS employee_id,
       expected_amount, booked_amount, coalesce(lines, 0) AS lines,
       coalesce(booked_amount, 0) - coalesce(expected_amount, 0) AS difference
FROM due d FULL JOIN booked b ON d.pay_date = b.pay_date AND d.employee_id IS NOT DISTINCT FROM b.employee_id"""

EMPLOYEE_HISTORY_BY_RUN_SQL = f"""
WITH {CHANGES},
c AS (SELECT *, date_trunc('hour', broker_time) AS batch FROM changes),
b0 AS (SELECT min(batch) AS b FROM c WHERE operation = 'I'),
boot AS (SELECT c.* FROM c, b0 WHERE c.batch = b0.b AND c.operation = 'I'
         QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY event_time, "offset", "partition") = 1),
later AS (SELECT c.* FROM c, b0 WHERE c.batch > b0.b
          QUALIFY row_number() OVER (PARTITION BY employee_id, batch
                                     ORDER BY event_time DESC, "offset" DESC, "partition" DESC) = 1),
eff AS (SELECT * FROM boot UNION ALL SELECT * FROM later),
nxt AS (SELECT *, first_value(CASE WHEN operation IN ('U', 'D') THEN {{'t': event_time, 'op': operation}} END
                              IGNORE NULLS) OVER (PARTITION BY employee_id ORDER BY batch
                                                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS e
        FROM eff)
SELECT sha256(CAST(employee_id AS VARCHAR) || '||' || CAST(event_time AS VARCHAR) || '||' || operation) AS surrogate_key,
       employee_id, after_employee_name AS employee_name, after_role AS role, after_department AS department,
       after_region_id AS region_id, after_joining_date AS joining_date, after_salary AS salary,
       CAST(event_time AS DATE) AS start_date, CAST(e.t AS DATE) AS end_date, e IS NULL AS is_curr,
       coalesce(e.op = 'D', false) AS is_del
FROM nxt WHERE operation IN ('I', 'U')"""



def _all_docs(table: str) -> str:
    """Every message (replays kept), with the payload when it is one JSON object."""
    return f"""
    SELECT * EXCLUDE (t), CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
    FROM (SELECT *, try(decode(value)) AS t, "timestamp" AT TIME ZONE 'UTC' AS broker_time FROM {table})"""


PARSE_SALES_FEED_SQL = f"""
WITH d AS ({_all_docs('sales_messages')})
SELECT {_str('event_id')}, {_int('sales_id', 'BIGINT')}, {_int('employee_id', 'BIGINT')},
       {_int('region_id', 'INTEGER')}, {_int('product_id', 'INTEGER')}, {_int('quantity', 'INTEGER')},
       {_int('sales_amount', 'BIGINT')}, {_ts('event_time')}, {_ts('ingestion_time')},
       "partition", "offset", broker_time AS "timestamp"
FROM d"""

PARSE_EXPENSE_FEED_SQL = f"""
WITH d AS ({_all_docs('expense_messages')})
SELECT {_int('expense_id', 'BIGINT')}, {_int('employee_id', 'BIGINT')}, {_int('region_id', 'INTEGER')},
       {_str('expense_type')}, {_int('expense_amount', 'BIGINT')}, {_ts('event_time')}, {_ts('ingestion_time')},
       "partition", "offset", broker_time AS "timestamp"
FROM d"""

FLATTEN_EMPLOYEE_CHANGES_SQL = f"""
WITH {CHANGES}
SELECT event_id, employee_id, before_employee_name, before_role, before_department, before_region_id,
       before_joining_date, before_salary, after_employee_name, after_role, after_department, after_region_id,
       after_joining_date, after_salary, operation, event_time, "offset"
FROM emp_flat
WHERE len(list_intersect(json_keys(emp_flat_j), ['event_id', 'employee_id', 'before', 'after', 'operation',
                                                'event_time', 'ingestion_time'])) > 0"""

HOURLY_DAILY_RECONCILIATION_SQL = f"""
WITH hourly AS ({HOURLY_PROFIT_SUMMARY_SQL}),
daily AS ({DAILY_PROFIT_SUMMARY_SQL}),
h AS (SELECT date, city, count(*) AS hourly_windows, CAST(sum(total_revenue) AS BIGINT) AS hourly_revenue,
             CAST(sum(total_expenses) AS BIGINT) AS hourly_expenses FROM hourly GROUP BY ALL)
SELECT d.date, d.city, coalesce(hourly_windows, 0) AS hourly_windows, coalesce(hourly_revenue, 0) AS hourly_revenue,
       d.total_revenue AS daily_revenue, coalesce(hourly_expenses, 0) AS hourly_expenses,
       d.total_expenses AS daily_expenses,
       coalesce(hourly_revenue, 0) = d.total_revenue AND coalesce(hourly_expenses, 0) = d.total_expenses AS matches
FROM daily d LEFT JOIN h USING (date, city)"""


PRODUCT_DAILY_VELOCITY_SQL = f"""
WITH {SALES_PARSED},
per AS (SELECT product_id, event_date, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS orders
        FROM sales_valid WHERE event_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
days AS (SELECT product_id, CAST(unnest(generate_series(min(event_date), (SELECT max(event_date) FROM sales_valid),
                                                        INTERVAL 1 DAY)) AS DATE) AS event_date
         FROM per GROUP BY product_id),
daily AS (SELECT product_id, event_date, coalesce(units, 0) AS units, coalesce(orders, 0) AS orders
          FROM days LEFT JOIN per USING (product_id, event_date))
SELECT product_id, event_date, units, orders,
       sum(units) OVER (PARTITION BY product_id ORDER BY event_date
                        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS trailing_avg_units
FROM daily"""


def _known(feed: str, key: str, amount: str, extra: str = "") -> str:
    """Facts as cleaned from only the messages before each month's end (``at_close``) and from all (``now``)."""
    kept = f"""QUALIFY row_number() OVER (PARTITION BY {key}, month ORDER BY event_time DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1"""
    valid = f"{key} IS NOT NULL AND region_id IS NOT NULL AND coalesce({amount} > 0, false){extra}"
    return f"""
{feed}_months AS (SELECT DISTINCT date_trunc('month', event_time)::DATE AS month FROM {feed}_parsed WHERE event_time IS NOT NULL),
{feed}_at_close AS (SELECT * FROM (SELECT * FROM {feed}_parsed, {feed}_months WHERE broker_time < month + INTERVAL 1 MONTH {kept})
                    WHERE {valid} AND date_trunc('month', event_time) = month),
{feed}_now AS (SELECT * FROM (SELECT *, date_trunc('month', event_time)::DATE AS m, NULL AS month FROM {feed}_parsed {kept})
               WHERE {valid} AND m IS NOT NULL),
{feed}_first AS (SELECT {key}, min(broker_time) AS first_time FROM {feed}_parsed GROUP BY ALL),
{feed}_states AS (
  SELECT month, region_id, {amount} AS closed, 0 AS late, 0 AS now FROM {feed}_at_close
  UNION ALL
  SELECT m, region_id, 0, CASE WHEN first_time >= m + INTERVAL 1 MONTH THEN {amount} ELSE 0 END, {amount}
  FROM {feed}_now JOIN {feed}_first USING ({key}))"""


MONTH_END_CLOSE_SQL = f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED},
{_known("sales", "sales_id", "sales_amount", " AND employee_id IS NOT NULL")}, {_known("exp", "expense_id", "expense_amount")},
states AS (SELECT month, region_id, closed, late, now, 0 AS closed_e, 0 AS late_e, 0 AS now_e FROM sales_states
           UNION ALL SELECT month, region_id, 0, 0, 0, closed, late, now FROM exp_states)
SELECT month, region_id, sum(closed)::BIGINT AS closed_revenue, sum(late)::BIGINT AS late_revenue,
       (sum(now) - sum(closed) - sum(late))::BIGINT AS corrected_revenue, sum(now)::BIGINT AS current_revenue,
       sum(closed_e)::BIGINT AS closed_expenses, sum(late_e)::BIGINT AS late_expenses,
       (sum(now_e) - sum(closed_e) - sum(late_e))::BIGINT AS corrected_expenses, sum(now_e)::BIGINT AS current_expenses
FROM states GROUP BY ALL"""

EMPLOYMENT_CHECK_SQL = f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED}, {CHANGES},
facts AS (SELECT 'sales' AS feed, sales_id AS fact_id, employee_id, event_date, sales_amount AS amount FROM sales_valid
          UNION ALL SELECT 'expenses', expense_id, employee_id, event_date, expense_amount FROM exp_valid),
near AS (SELECT f.*, (SELECT min(start_date) FROM history h WHERE h.employee_id = f.employee_id) AS hired,
                (SELECT max(end_date) FROM history h WHERE h.employee_id = f.employee_id AND end_date <= f.event_date) AS gone
         FROM facts f
         WHERE employee_id IS NOT NULL AND event_date IS NOT NULL AND NOT EXISTS (
           FROM history h WHERE h.employee_id = f.employee_id AND start_date <= event_date AND (end_date IS NULL OR event_date < end_date)))
SELECT feed, fact_id, employee_id, event_date, amount,
       CASE WHEN hired IS NULL THEN 'unknown' WHEN event_date < hired THEN 'before_hire' ELSE 'after_exit' END AS reason,
       CASE WHEN event_date < hired THEN hired ELSE gone END AS nearest_date,
       CAST(abs(event_date - CASE WHEN event_date < hired THEN hired ELSE gone END) AS INTEGER) AS days_off
FROM near"""

PRODUCT_PROFIT_SQL = f"""
WITH {SALES_PARSED}, {EXPENSES_PARSED},
sold AS (SELECT date_trunc('month', event_date)::DATE AS month, region_id, product_id, sum(quantity) AS units, sum(sales_amount) AS revenue
         FROM sales_valid WHERE event_date IS NOT NULL GROUP BY ALL),
spent AS (SELECT date_trunc('month', event_date)::DATE AS month, region_id, sum(expense_amount) AS expenses
          FROM exp_valid WHERE event_date IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT s.month, product_id, units, revenue,
         coalesce(expenses, 0) * (revenue / sum(revenue) OVER (PARTITION BY s.month, s.region_id)) AS expenses
  FROM sold s LEFT JOIN spent e USING (month, region_id)
  UNION ALL SELECT month, NULL, 0, 0, expenses FROM spent ANTI JOIN sold USING (month, region_id)),
earned AS (SELECT month, product_id, coalesce(sum(units), 0)::BIGINT AS units, sum(revenue)::BIGINT AS revenue, sum(expenses) AS shared_expenses
           FROM shares GROUP BY ALL)
SELECT month, product_id, product_name, units, revenue, shared_expenses, revenue - shared_expenses AS profit
FROM earned LEFT JOIN product_catalog USING (product_id)"""

ENRICHED_SALES_SQL = f"""
WITH {SALES_PARSED}, {REGIONS}, {CHANGES}
SELECT sales_id, event_time, event_date, s.region_id, s.product_id, s.employee_id, quantity, sales_amount, city, product_name, category,
       employee_name AS seller_name, role AS seller_role, department AS seller_department, h.region_id AS seller_region_id
FROM sales_valid s LEFT JOIN regions r ON r.region_id = s.region_id LEFT JOIN product_catalog p ON p.product_id = s.product_id
LEFT JOIN history h ON h.employee_id = s.employee_id AND start_date <= event_date AND (end_date IS NULL OR event_date < end_date)"""


ORACLES = {
    "month_end_close": MONTH_END_CLOSE_SQL,
    "employment_check": EMPLOYMENT_CHECK_SQL,
    "enriched_sales": ENRICHED_SALES_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "quarantine_sales": QUARANTINE_SALES_SQL,
    "clean_expenses": CLEAN_EXPENSES_SQL,
    "quarantine_expenses": QUARANTINE_EXPENSES_SQL,
    "region_dimension": REGION_DIMENSION_SQL,
    "hourly_profit_summary": HOURLY_PROFIT_SUMMARY_SQL,
    "daily_profit_summary": DAILY_PROFIT_SUMMARY_SQL,
    "hourly_expense_summary": HOURLY_EXPENSE_SUMMARY_SQL,
    "weekly_profit_history": WEEKLY_PROFIT_HISTORY_SQL,
    "employee_leaderboard": EMPLOYEE_LEADERBOARD_SQL,
    "seller_concentration": SELLER_CONCENTRATION_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "line_pricing_check": LINE_PRICING_CHECK_SQL,
    "regional_cost": REGIONAL_COST_SQL,
    "expense_categories": EXPENSE_CATEGORIES_SQL,
    "refunds_by_region": REFUNDS_BY_REGION_SQL,
    "week_of_month": WEEK_OF_MONTH_SQL,
    "orphan_region_facts": ORPHAN_REGION_FACTS_SQL,
    "employee_cost_vs_revenue": EMPLOYEE_COST_VS_REVENUE_SQL,
    "employee_history": EMPLOYEE_HISTORY_SQL,
    "current_employees": CURRENT_EMPLOYEES_SQL,
    "headcount_by_department": HEADCOUNT_BY_DEPARTMENT_SQL,
    "distinct_employees": DISTINCT_EMPLOYEES_SQL,
    "employee_snapshot_asof": EMPLOYEE_SNAPSHOT_ASOF_SQL,
    "payroll_run": PAYROLL_RUN_SQL,
    "salary_band_check": SALARY_BAND_CHECK_SQL,
    "employee_change_audit": EMPLOYEE_CHANGE_AUDIT_SQL,
    "transfer_flows": TRANSFER_FLOWS_SQL,
    "monthly_attrition": MONTHLY_ATTRITION_SQL,
    "sales_by_department_asof": SALES_BY_DEPARTMENT_ASOF_SQL,
    "top_products_by_region": TOP_PRODUCTS_BY_REGION_SQL,
    "region_revenue_share": REGION_REVENUE_SHARE_SQL,
    "quarantine_reasons": QUARANTINE_REASONS_SQL,
    "expense_by_category_daily": EXPENSE_BY_CATEGORY_DAILY_SQL,
    "season_weights": SEASON_WEIGHTS_SQL,
    "hourly_sales_by_run": HOURLY_SALES_BY_RUN_SQL,
    "late_sales_excluded": LATE_SALES_EXCLUDED_SQL,
    "hourly_expense_by_run": HOURLY_EXPENSE_BY_RUN_SQL,
    "hourly_profit_by_run": HOURLY_PROFIT_BY_RUN_SQL,
    "daily_profit_by_run": DAILY_PROFIT_BY_RUN_SQL,
    "week_to_date_profit": WEEK_TO_DATE_PROFIT_SQL,
    "previous_week_profit": PREVIOUS_WEEK_PROFIT_SQL,
    "trading_calendar_flags": TRADING_CALENDAR_FLAGS_SQL,
    "payroll_vs_booked_salary": PAYROLL_VS_BOOKED_SALARY_SQL,
    "employee_history_by_run": EMPLOYEE_HISTORY_BY_RUN_SQL,
    "flatten_employee_changes": FLATTEN_EMPLOYEE_CHANGES_SQL,
    "hourly_daily_reconciliation": HOURLY_DAILY_RECONCILIATION_SQL,
    "product_daily_velocity": PRODUCT_DAILY_VELOCITY_SQL,
}
