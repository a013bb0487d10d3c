"""Reference SQL (DuckDB dialect) stating what each job returns, over the raw
tables registered as views under their own names (calls, messages, internet,
users, plans, users_behavior). Tests run these statements in DuckDB and compare
them with the Spark jobs; they are written independently of the Spark plans.
"""

from __future__ import annotations

_DATE_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'"


def _valid(x: str) -> str:
    return (f"(COALESCE(regexp_full_match({x}, {_DATE_SHAPE}), FALSE) "
            f"AND try_strptime(substr({x}, 1, 10), '%Y-%m-%d') IS NOT NULL)")


def _ym(x: str) -> str:
    return f"CASE WHEN {_valid(x)} THEN substr({x}, 1, 7) END"


def _moy(x: str) -> str:
    return f"CASE WHEN {_valid(x)} THEN CAST(substr({x}, 6, 2) AS INTEGER) END"


def _nn(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _minutes(rule: str) -> str:
    d = _nn("duration")
    if rule == "none":
        return d
    if rule == "ceil_min1":
        return f"GREATEST(CEIL(COALESCE({d}, 0)), 1)"
    return f"(CASE WHEN CEIL({d}) = 0 THEN 1 ELSE CEIL({d}) END)"


def _usage(rule: str = "none", month=_ym) -> str:
    return f"""
  u AS (
    SELECT user_id, {month('call_date')} AS month, CAST({_minutes(rule)} AS DECIMAL(30, 6)) AS mins,
           0 AS msg, CAST(NULL AS DECIMAL(30, 6)) AS mb FROM calls
    UNION ALL SELECT user_id, {month('message_date')}, NULL, 1, NULL FROM messages
    UNION ALL SELECT user_id, {month('session_date')}, NULL, 0, CAST({_nn('mb_used')} AS DECIMAL(30, 6)) FROM internet),
  g AS (
    SELECT user_id, month, CAST(COALESCE(SUM(mins), 0) AS DOUBLE) AS total_minutes,
           CAST(SUM(msg) AS BIGINT) AS messages_sent,
           CAST(COALESCE(SUM(mb), 0) AS DOUBLE) AS data_volume_mb
    FROM u GROUP BY user_id, month)"""


_TARIFF = ["minutes_included", "messages_included", "mb_per_month_included", "usd_monthly_pay",
           "usd_per_minute", "usd_per_message", "usd_per_gb"]


def _billed(rule: str = "none", month=_ym, rounded: bool = True) -> str:
    zero_terms = ",\n           ".join(
        f"COALESCE(p.{c}, 0)" + ("" if c.startswith("usd") else "") + f" AS {c}" for c in _TARIFF)
    revenue = ("usd_monthly_pay + excess_minutes * usd_per_minute"
               " + excess_messages * usd_per_message + excess_data_gb * usd_per_gb")
    if rounded:
        revenue = f"CAST(round_even(({revenue}) * 100, 0) AS DOUBLE) / 100"
    return f"""WITH {_usage(rule, month).strip()},
  j AS (
    SELECT g.user_id, g.month, s.plan, s.city, g.total_minutes, g.messages_sent, g.data_volume_mb,
           {zero_terms}
    FROM g LEFT JOIN users s ON g.user_id = s.user_id LEFT JOIN plans p ON s.plan = p.plan_name),
  x AS (
    SELECT *, GREATEST(total_minutes - minutes_included, 0) AS excess_minutes,
           CAST(GREATEST(messages_sent - messages_included, 0) AS BIGINT) AS excess_messages,
           GREATEST((data_volume_mb - mb_per_month_included) / 1024.0, 0) AS excess_data_gb
    FROM j),
  billed AS (
    SELECT user_id, month, plan, city, total_minutes, messages_sent, data_volume_mb,
           {', '.join(_TARIFF)}, excess_minutes, excess_messages, excess_data_gb,
           CAST({revenue} AS DOUBLE) AS monthly_revenue
    FROM x)"""


BILLED_USER_MONTHS_SQL = _billed() + "\nSELECT * FROM billed"

_SUMMARY = """
SELECT plan, COUNT(*) AS user_months, AVG(monthly_revenue) AS mean_revenue,
       CAST(median(monthly_revenue) AS DOUBLE) AS median_revenue,
       SUM(monthly_revenue) AS total_revenue
FROM billed WHERE plan IS NOT NULL GROUP BY plan"""

PLAN_PROFITABILITY_SQL = _billed("ceil_min1") + _SUMMARY
SQL_USAGE_SUMMARY_SQL = _billed() + _SUMMARY

PROFITABILITY_NOTEBOOK_SQL = _billed("ceil_zero_to_one", _moy, rounded=False) + """
SELECT user_id, CAST(month AS INTEGER) AS month, plan, total_minutes, messages_sent,
       data_volume_mb, monthly_revenue FROM billed"""

ROUNDING_RULE_REVENUE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_billed(rule)}\n SELECT '{rule}' AS rule, plan, COUNT(*) AS user_months, "
    f"SUM(total_minutes) AS total_minutes, SUM(monthly_revenue) AS total_revenue "
    f"FROM billed WHERE plan IS NOT NULL GROUP BY plan)"
    for rule in ("none", "ceil_min1", "ceil_zero_to_one"))

MERGE_USAGE_SQL = f"WITH {_usage().strip()}\nSELECT * FROM g"

USER_MONTH_PLANS_SQL = f"""WITH {_usage().strip()}
SELECT g.user_id, g.month, s.plan, s.city, g.total_minutes, g.messages_sent, g.data_volume_mb,
       {', '.join('p.' + c for c in _TARIFF)}
FROM g LEFT JOIN users s ON g.user_id = s.user_id LEFT JOIN plans p ON s.plan = p.plan_name"""

MONTHLY_MINUTES_SQL = f"""
SELECT user_id, {_ym('call_date')} AS month,
       CAST(COALESCE(SUM({_nn('duration')}), 0) AS DOUBLE) AS total_minutes
FROM calls GROUP BY ALL"""

MONTHLY_BILLABLE_MINUTES_SQL = f"""
SELECT user_id, {_ym('call_date')} AS month, CAST(SUM({_minutes('ceil_min1')}) AS BIGINT) AS total_minutes
FROM calls GROUP BY ALL"""

MINUTES_BY_MONTH_OF_YEAR_SQL = f"""
SELECT user_id, {_moy('call_date')} AS month,
       CAST(COALESCE(SUM({_minutes('ceil_zero_to_one')}), 0) AS BIGINT) AS total_minutes
FROM calls GROUP BY ALL"""

MONTHLY_MESSAGES_SQL = f"""
SELECT user_id, {_ym('message_date')} AS month, COUNT(*) AS messages_sent FROM messages GROUP BY ALL"""

MONTHLY_DATA_SQL = f"""
SELECT user_id, {_ym('session_date')} AS month,
       CAST(COALESCE(SUM({_nn('mb_used')}), 0) AS DOUBLE) AS data_volume_mb
FROM internet GROUP BY ALL"""

MONTHLY_CALL_COUNT_SQL = f"""
SELECT user_id, {_ym('call_date')} AS month, COUNT(*) AS calls_made FROM calls GROUP BY ALL"""

ORPHAN_USAGE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE s.user_id IS NULL) AS orphan_records,
       COUNT(DISTINCT CASE WHEN s.user_id IS NULL THEN r.user_id END) AS orphan_users
FROM {t} r LEFT JOIN (SELECT DISTINCT user_id FROM users) s ON r.user_id = s.user_id"""
                                        for t in ("calls", "messages", "internet"))

UNPARSED_USAGE_DATES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, id, user_id, {c} AS date_text FROM {t} WHERE NOT {_valid(c)}"""
                                                for t, c in (("calls", "call_date"),
                                                             ("messages", "message_date"),
                                                             ("internet", "session_date")))

_VIEW = f"""WITH
  cm AS (SELECT user_id, {_ym('call_date')} AS month,
                CAST(COALESCE(SUM({_nn('duration')}), 0) AS DOUBLE) AS total_minutes
         FROM calls GROUP BY ALL),
  mm AS (SELECT user_id, {_ym('message_date')} AS month, COUNT(*) AS n FROM messages GROUP BY ALL),
  im AS (SELECT user_id, {_ym('session_date')} AS month,
                CAST(COALESCE(SUM({_nn('mb_used')}), 0) AS DOUBLE) AS mb FROM internet GROUP BY ALL),
  mu AS (
    SELECT s.user_id, s.plan, s.city, cm.month, COALESCE(cm.total_minutes, 0) AS total_minutes,
           CAST(COALESCE(mm.n, 0) AS BIGINT) AS messages_sent,
           CAST(COALESCE(im.mb, 0) AS DOUBLE) AS data_volume_mb
    FROM users s LEFT JOIN cm ON s.user_id = cm.user_id
    LEFT JOIN mm ON mm.user_id = s.user_id AND mm.month = cm.month
    LEFT JOIN im ON im.user_id = s.user_id AND im.month = cm.month),
  pf AS (
    SELECT mu.user_id, mu.month, mu.plan, mu.city, mu.total_minutes, mu.messages_sent,
           mu.data_volume_mb, {', '.join('p.' + c for c in _TARIFF)}
    FROM mu LEFT JOIN plans p ON p.plan_name = mu.plan)"""

ANALYSIS_VIEWS_SQL = _VIEW + "\nSELECT * FROM pf"
AVERAGE_USAGE_SQL = _VIEW + """
SELECT plan, AVG(total_minutes) AS avg_minutes, AVG(messages_sent) AS avg_messages,
       AVG(data_volume_mb) AS avg_data_mb FROM pf GROUP BY plan"""
PLAN_BASE_FEE_SQL = _VIEW + "\nSELECT plan, AVG(usd_monthly_pay) AS avg_base_fee FROM pf GROUP BY plan"
TOTAL_USAGE_SUMMARY_SQL = _VIEW + """
SELECT plan, SUM(total_minutes) AS total_minutes, CAST(SUM(messages_sent) AS BIGINT) AS total_messages,
       SUM(data_volume_mb) AS total_data_mb FROM pf GROUP BY plan"""
AB_TESTING_METRICS_SQL = _VIEW + """
SELECT plan, AVG(data_volume_mb) AS avg_mb, AVG(total_minutes) AS avg_minutes FROM pf GROUP BY plan"""

USAGE_BY_PLAN_MONTH_SQL = BILLED_USER_MONTHS_SQL.replace("\nSELECT * FROM billed", """
SELECT plan, month, COUNT(*) AS user_months, AVG(total_minutes) AS avg_minutes,
       AVG(messages_sent) AS avg_messages, AVG(data_volume_mb) AS avg_data_mb
FROM billed WHERE plan IS NOT NULL AND month IS NOT NULL GROUP BY plan, month""")

REGION_PLAN_REVENUE_SQL = _billed() + """
SELECT plan, CASE WHEN COALESCE(regexp_matches(city, 'NY-NJ', 'i'), FALSE) THEN 'NY-NJ' ELSE 'other' END AS region,
       COUNT(*) AS user_months, AVG(monthly_revenue) AS mean_revenue,
       CAST(median(monthly_revenue) AS DOUBLE) AS median_revenue, SUM(monthly_revenue) AS total_revenue
FROM billed WHERE plan IS NOT NULL GROUP BY ALL"""

OVERAGE_SHARE_SQL = _billed() + """
SELECT plan, COUNT(*) AS user_months,
       AVG(CASE WHEN monthly_revenue > usd_monthly_pay THEN 1.0 ELSE 0.0 END) AS over_fee_share,
       AVG(CASE WHEN excess_minutes > 0 THEN 1.0 ELSE 0.0 END) AS minutes_over_share,
       AVG(CASE WHEN excess_messages > 0 THEN 1.0 ELSE 0.0 END) AS messages_over_share,
       AVG(CASE WHEN excess_data_gb > 0 THEN 1.0 ELSE 0.0 END) AS data_over_share,
       AVG(monthly_revenue - usd_monthly_pay) AS mean_overage,
       SUM(monthly_revenue - usd_monthly_pay) AS overage_revenue
FROM billed WHERE plan IN (SELECT plan_name FROM plans) GROUP BY plan"""

REVENUE_BY_MONTH_SQL = _billed() + """
SELECT month, plan, COUNT(DISTINCT user_id) AS users, SUM(monthly_revenue) AS revenue,
       SUM(monthly_revenue) / COUNT(DISTINCT user_id) AS arpu
FROM billed WHERE plan IS NOT NULL AND month IS NOT NULL GROUP BY month, plan"""

_TOTALS = """
  totals AS (
    SELECT user_id, any_value(plan) AS plan, any_value(city) AS city, COUNT(*) AS months_billed,
           SUM(monthly_revenue) AS total_revenue, SUM(monthly_revenue) / COUNT(*) AS mean_revenue
    FROM billed GROUP BY user_id)"""
USER_REVENUE_TOTALS_SQL = _billed() + "," + _TOTALS + "\nSELECT * FROM totals"
TOP_REVENUE_USERS_SQL = _billed() + "," + _TOTALS + """
SELECT plan, rank, user_id, total_revenue, months_billed FROM (
  SELECT plan, CAST(row_number() OVER (PARTITION BY plan ORDER BY total_revenue DESC, user_id) AS INTEGER) AS rank,
         user_id, total_revenue, months_billed FROM totals WHERE plan IS NOT NULL)
WHERE rank <= 10"""

REVENUE_TREND_SQL = _billed() + """
SELECT plan, COUNT(*) AS rows,
       regr_slope(monthly_revenue, x) AS slope, regr_intercept(monthly_revenue, x) AS intercept
FROM (SELECT plan, monthly_revenue,
             CAST(12 * (CAST(substr(month, 1, 4) AS INTEGER) - 2018) + CAST(substr(month, 6, 2) AS INTEGER) AS DOUBLE) AS x
      FROM billed WHERE plan IS NOT NULL AND month IS NOT NULL) GROUP BY plan"""


def _histogram(value: str) -> str:
    return _billed() + f""",
  v AS (SELECT plan, {value} AS v FROM billed WHERE plan IS NOT NULL),
  b AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 30.0 AS w FROM v),
  k0 AS (SELECT plan, v, LEAST(GREATEST(CAST(FLOOR((v - lo) / w) AS INTEGER), 0), 29) AS k, lo, hi, w
         FROM v, b),
  k1 AS (SELECT plan, CASE WHEN hi = lo THEN 0
                           WHEN lo + k * w > v THEN k - 1
                           WHEN k < 29 AND lo + (k + 1) * w <= v THEN k + 1 ELSE k END AS bin FROM k0),
  c AS (SELECT plan, bin, COUNT(*) AS rows FROM k1 GROUP BY ALL),
  grid AS (SELECT plan, CAST(g.bin AS INTEGER) AS bin FROM (SELECT DISTINCT plan FROM v),
           (SELECT generate_series AS bin FROM generate_series(0, 29)) g)
SELECT grid.plan, grid.bin, lo + grid.bin * w AS bin_start, lo + (grid.bin + 1) * w AS bin_end,
       CAST(COALESCE(c.rows, 0) AS BIGINT) AS rows
FROM grid CROSS JOIN b LEFT JOIN c ON c.plan = grid.plan AND c.bin = grid.bin"""


REVENUE_HISTOGRAM_SQL = _histogram("monthly_revenue")
DATA_USAGE_HISTOGRAM_SQL = _histogram("data_volume_mb")

REVENUE_DENSITY_SQL = _billed() + """,
  v AS (SELECT plan, monthly_revenue AS v FROM billed WHERE plan IS NOT NULL),
  s AS (SELECT plan, COUNT(*) AS n, stddev_samp(v) * pow(COUNT(*), -0.2) AS h, MIN(v) AS lo, MAX(v) AS hi
        FROM v GROUP BY plan HAVING COUNT(*) >= 2 AND stddev_samp(v) > 0),
  grid AS (SELECT s.*, CAST(j.generate_series AS INTEGER) AS point,
                  lo + j.generate_series * (hi - lo) / 199.0 AS x
           FROM s, generate_series(0, 199) j)
SELECT grid.plan, point, x,
       SUM(exp(-0.5 * ((x - v.v) / h) * ((x - v.v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM grid JOIN v ON v.plan = grid.plan GROUP BY grid.plan, point, x, n, h"""

REVENUE_BOX_SUMMARY_SQL = _billed() + """,
  v AS (SELECT plan, monthly_revenue AS v FROM billed WHERE plan IS NOT NULL),
  q AS (SELECT plan, COUNT(*) AS rows, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM v GROUP BY plan)
SELECT q.plan, q.rows, q.q1, q.median, q.q3,
       MIN(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON v.plan = q.plan GROUP BY q.plan, q.rows, q.q1, q.median, q.q3"""

_BEHAVIOR_NN = (f"user_id, calls, {_nn('minutes')} AS minutes, messages, {_nn('mb_used')} AS mb_used, "
                "is_ultra")

USER_ACTIVITY_SQL = f"""
SELECT user_id, is_ultra,
       CASE WHEN SUM(calls) = 0 AND SUM(messages) = 0 AND SUM(mb_used) = 0 THEN 0 ELSE 1 END AS last_activity
FROM (SELECT {_BEHAVIOR_NN} FROM users_behavior) GROUP BY user_id, is_ultra"""

CHURN_RETENTION_SQL = f"""
SELECT is_ultra, COUNT(DISTINCT user_id) AS total_users,
       COUNT(*) FILTER (WHERE last_activity = 0) AS churned_users,
       round(COUNT(*) FILTER (WHERE last_activity = 0) / COUNT(DISTINCT user_id), 4) AS churn_rate,
       1 - round(COUNT(*) FILTER (WHERE last_activity = 0) / COUNT(DISTINCT user_id), 4) AS retention_rate
FROM ({USER_ACTIVITY_SQL}) GROUP BY is_ultra"""

RETENTION_COMPARISON_SQL = f"""
SELECT MAX(churn_rate) FILTER (WHERE is_ultra = 0) AS basic_churn,
       MAX(churn_rate) FILTER (WHERE is_ultra = 1) AS premium_churn,
       MAX(retention_rate) FILTER (WHERE is_ultra = 0) AS basic_retention,
       MAX(retention_rate) FILTER (WHERE is_ultra = 1) AS premium_retention,
       CASE WHEN MAX(retention_rate) FILTER (WHERE is_ultra = 1)
                 > MAX(retention_rate) FILTER (WHERE is_ultra = 0) THEN 'premium' ELSE 'basic' END AS better_plan
FROM ({CHURN_RETENTION_SQL})"""

DEDUPLICATE_BEHAVIOR_SQL = """
SELECT MIN(user_id) AS user_id, calls, minutes, messages, mb_used, is_ultra
FROM users_behavior GROUP BY calls, minutes, messages, mb_used, is_ultra"""

BLOCK_COHORT_USAGE_SQL = f"""
SELECT CAST(FLOOR(user_id / 100) AS BIGINT) AS block, COUNT(*) AS rows, AVG(calls) AS avg_calls,
       AVG(minutes) AS avg_minutes, AVG(messages) AS avg_messages, AVG(mb_used) AS avg_mb_used
FROM ({DEDUPLICATE_BEHAVIOR_SQL})
WHERE calls IS NOT NULL AND minutes IS NOT NULL AND NOT isnan(minutes) AND messages IS NOT NULL
  AND mb_used IS NOT NULL AND NOT isnan(mb_used)
GROUP BY ALL"""

USAGE_PREVIEW_SQL = """
SELECT * FROM users_behavior
ORDER BY user_id NULLS FIRST, calls NULLS FIRST, minutes NULLS FIRST, messages NULLS FIRST,
         mb_used NULLS FIRST, is_ultra NULLS FIRST
LIMIT 5"""

TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count, "
    f"CAST((SELECT COUNT(*) FROM (DESCRIBE SELECT * FROM {t})) AS INTEGER) AS column_count"
    for t in ("calls", "messages", "internet", "users", "plans", "users_behavior"))

APPEND_BEHAVIOR_RERUN_SQL = "SELECT * FROM users_behavior UNION ALL SELECT * FROM users_behavior"

STREAM_CALLS_INGEST_SQL = "SELECT DISTINCT id, user_id, call_date, duration FROM calls"

NORMALIZED_BEHAVIOR_SQL = "SELECT user_id, calls, minutes, messages, mb_used, is_ultra FROM users_behavior"

LOADED_BEHAVIOR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_id, calls,
       {_nn('minutes')} AS minutes, messages, {_nn('mb_used')} AS mb_used, is_ultra
FROM users_behavior"""

CSV_CALLS_SQL = f"""
SELECT NULLIF(id, '') AS id, user_id, NULLIF(call_date, '') AS call_date, {_nn('duration')} AS duration
FROM calls"""

REVENUE_BY_CITY_SQL = _billed() + """
SELECT plan, city, COUNT(DISTINCT user_id) AS subscribers, COUNT(*) AS user_months,
       SUM(monthly_revenue) AS total_revenue, SUM(monthly_revenue) / COUNT(*) AS mean_revenue,
       SUM(monthly_revenue) / COUNT(DISTINCT user_id) AS revenue_per_subscriber
FROM billed WHERE plan IS NOT NULL GROUP BY plan, city"""


def _one_row_per_id(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id) = 1)"


def _surplus(table: str, date: str, name: str) -> str:
    return (f"SELECT user_id, {_ym(date)} AS month, '{name}' AS kind FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY id) > 1")


# Bills of all rows against bills of one row per record id.
RESENT_RECORD_REFUNDS_SQL = f"""
WITH surplus AS (
  {_surplus('calls', 'call_date', 'c')} UNION ALL {_surplus('messages', 'message_date', 'm')}
  UNION ALL {_surplus('internet', 'session_date', 's')}),
copies AS (
  SELECT user_id, month, count(*) FILTER (kind = 'c') AS surplus_calls, count(*) FILTER (kind = 'm') AS surplus_messages,
         count(*) FILTER (kind = 's') AS surplus_sessions FROM surplus GROUP BY user_id, month),
every AS ({BILLED_USER_MONTHS_SQL}),
single AS (
  WITH calls AS {_one_row_per_id('calls')}, messages AS {_one_row_per_id('messages')}, internet AS {_one_row_per_id('internet')}
  SELECT * FROM ({BILLED_USER_MONTHS_SQL}))
SELECT k.user_id, k.month, e.plan, surplus_calls, surplus_messages, surplus_sessions, e.monthly_revenue AS billed_revenue,
       s.monthly_revenue AS correct_revenue, round(e.monthly_revenue - s.monthly_revenue, 2) AS refund
FROM copies k JOIN every e ON e.user_id = k.user_id AND e.month IS NOT DISTINCT FROM k.month
JOIN single s ON s.user_id = k.user_id AND s.month IS NOT DISTINCT FROM k.month"""


ALLOWANCE_EXCEEDED_DATES_SQL = f"""
WITH used AS (
  SELECT user_id, call_date AS d, 'minutes' AS service, CAST({_nn('duration')} AS DECIMAL(30, 4)) AS amount FROM calls
  UNION ALL SELECT user_id, message_date, 'messages', 1 FROM messages
  UNION ALL SELECT user_id, session_date, 'data', CAST({_nn('mb_used')} AS DECIMAL(30, 4)) FROM internet),
days AS (
  SELECT user_id, service, CAST(substr(d, 1, 10) AS DATE) AS day, sum(COALESCE(amount, 0)) AS amount
  FROM used WHERE {_valid('d')} GROUP BY ALL),
terms AS (
  SELECT user_id, unnest([{{'service': 'minutes', 'included': minutes_included}}, {{'service': 'messages', 'included': messages_included}},
                          {{'service': 'data', 'included': mb_per_month_included}}], recursive := true)
  FROM users JOIN plans ON plan = plan_name),
running AS (
  SELECT a.user_id, strftime(a.day, '%Y-%m') AS month, a.service, a.day, sum(b.amount) AS so_far
  FROM days a JOIN days b ON a.user_id = b.user_id AND a.service = b.service AND b.day <= a.day
       AND date_trunc('month', a.day) = date_trunc('month', b.day) GROUP BY ALL)
SELECT r.user_id, r.month, r.service, t.included, min(r.day) FILTER (round(so_far, 2) > included) AS exceeded_on,
       CAST(arg_max(round(so_far, 2), r.day) AS DOUBLE) AS month_usage
FROM running r JOIN terms t ON r.user_id = t.user_id AND r.service = t.service GROUP BY ALL HAVING exceeded_on IS NOT NULL"""


MONTHLY_CHURN_SQL = f"""
WITH a AS (
  SELECT DISTINCT u.user_id, plan, CAST(month || '-01' AS DATE) AS m FROM (
    SELECT user_id, {_ym('call_date')} AS month FROM calls UNION ALL SELECT user_id, {_ym('message_date')} FROM messages
    UNION ALL SELECT user_id, {_ym('session_date')} FROM internet WHERE {_nn('mb_used')} > 0) u
  LEFT JOIN users USING (user_id) WHERE month IS NOT NULL),
now_or_before AS (
  SELECT user_id, plan, m FROM a UNION SELECT user_id, plan, CAST(m + INTERVAL 1 MONTH AS DATE) FROM a),
flags AS (
  SELECT x.user_id, x.plan, x.m, EXISTS (SELECT 1 FROM a WHERE a.user_id = x.user_id AND a.m = x.m) AS active,
         EXISTS (SELECT 1 FROM a WHERE a.user_id = x.user_id AND a.m = x.m - INTERVAL 1 MONTH) AS previous,
         EXISTS (SELECT 1 FROM a WHERE a.user_id = x.user_id AND a.m < x.m) AS earlier
  FROM now_or_before x WHERE x.m <= (SELECT max(m) FROM a))
SELECT strftime(m, '%Y-%m') AS month, plan, count(*) FILTER (active) AS active_users, count(*) FILTER (previous) AS previous_users,
       count(*) FILTER (previous AND NOT active) AS churned_users,
       round(count(*) FILTER (previous AND NOT active) / nullif(count(*) FILTER (previous), 0), 4) AS churn_rate,
       count(*) FILTER (active AND NOT earlier) AS new_users,
       count(*) FILTER (active AND earlier AND NOT previous) AS returned_users
FROM flags GROUP BY m, plan"""


CHEAPEST_PLANS_SQL = _billed() + """,
  offers AS (
    SELECT b.user_id, p.plan_name, count(*) AS months_billed, CAST(sum(CAST(round_even((p.usd_monthly_pay
             + greatest(total_minutes - p.minutes_included, 0) * p.usd_per_minute
             + greatest(messages_sent - p.messages_included, 0) * p.usd_per_message
             + greatest((data_volume_mb - p.mb_per_month_included) / 1024.0, 0) * p.usd_per_gb) * 100, 0) AS BIGINT)) AS BIGINT) AS cents
    FROM billed b, plans p GROUP BY b.user_id, p.plan_name),
  ranked AS (
    SELECT o.*, u.plan, max(cents) FILTER (o.plan_name = u.plan) OVER (PARTITION BY o.user_id) AS own,
           row_number() OVER (PARTITION BY o.user_id ORDER BY cents, COALESCE(o.plan_name <> u.plan, TRUE), o.plan_name) AS place
    FROM offers o LEFT JOIN users u USING (user_id))
SELECT user_id, plan, months_billed, own / 100 AS current_cost, plan_name AS best_plan, cents / 100 AS best_cost,
       (own - cents) / 100 AS saving FROM ranked WHERE place = 1"""


COHORT_LIFETIME_VALUE_SQL = _billed() + """,
  b AS (
    SELECT user_id, plan, CAST(month || '-01' AS DATE) AS m, monthly_revenue,
           min(CAST(month || '-01' AS DATE)) OVER (PARTITION BY user_id) AS cohort
    FROM billed WHERE month IS NOT NULL),
  grid AS (
    SELECT plan, cohort, unnest(generate_series(0, datediff('month', cohort, (SELECT max(m) FROM b)))) AS age,
           count(DISTINCT user_id) AS cohort_users FROM b GROUP BY plan, cohort)
SELECT g.plan, strftime(g.cohort, '%Y-%m') AS cohort, g.age, g.cohort_users,
       count(DISTINCT user_id) FILTER (datediff('month', b.cohort, b.m) = g.age) AS active_users,
       count(DISTINCT user_id) FILTER (datediff('month', b.cohort, b.m) = g.age) / g.cohort_users AS retention_rate,
       sum(monthly_revenue) AS cumulative_revenue, sum(monthly_revenue) / g.cohort_users AS revenue_per_user
FROM grid g JOIN b ON b.plan IS NOT DISTINCT FROM g.plan AND b.cohort = g.cohort AND datediff('month', b.cohort, b.m) <= g.age
GROUP BY g.plan, g.cohort, g.age, g.cohort_users"""


FORECAST_PLAN_REVENUE_SQL = _billed() + """,
  r AS (
    SELECT plan, CAST(month || '-01' AS DATE) AS m, sum(monthly_revenue) AS y
    FROM billed WHERE plan IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
  edge AS (SELECT max(m) AS last FROM r),
  months AS (
    SELECT plan, CAST(unnest(generate_series(min(m), (SELECT last FROM edge), INTERVAL 1 MONTH)) AS DATE) AS m FROM r GROUP BY plan),
  s AS (
    SELECT o.plan, o.m, datediff('month', DATE '2018-01-01', o.m) AS x, COALESCE(y, 0) AS y FROM months o LEFT JOIN r USING (plan, m)),
  fit AS (SELECT DISTINCT plan, ahead, last - to_months(CASE WHEN ahead THEN 0 ELSE 3 END) AS until FROM r, edge, (VALUES (TRUE), (FALSE)) v(ahead)),
  slopes AS (
    SELECT f.plan, f.ahead, f.until, median((q.y - p.y) / (q.x - p.x)) AS slope
    FROM fit f JOIN s p ON p.plan = f.plan AND p.m <= f.until JOIN s q ON q.plan = f.plan AND q.m <= f.until AND p.x < q.x GROUP BY ALL),
  lines AS (
    SELECT k.plan, k.ahead, slope, median(s.y - slope * s.x) AS intercept
    FROM slopes k JOIN s ON s.plan = k.plan AND s.m <= k.until GROUP BY ALL)
SELECT f.plan, strftime(until + to_months(k), '%Y-%m') AS month, CASE WHEN NOT f.ahead THEN COALESCE(r.y, 0) END AS actual,
       intercept + slope * datediff('month', DATE '2018-01-01', until + to_months(k)) AS forecast
FROM (SELECT *, CAST(unnest([1, 2, 3]) AS INTEGER) AS k FROM fit) f LEFT JOIN lines l ON l.plan = f.plan AND l.ahead = f.ahead
LEFT JOIN r ON r.plan = f.plan AND r.m = until + to_months(k)"""


CHURN_BY_USAGE_DECILE_SQL = f"""
WITH each AS (SELECT * FROM users_behavior QUALIFY row_number() OVER (PARTITION BY user_id) = 1),
u AS (
  SELECT round({_nn('minutes')} + messages + {_nn('mb_used')}, 2) AS usage,
         COALESCE(calls = 0 AND messages = 0 AND {_nn('mb_used')} = 0, FALSE) AS gone FROM each),
d AS (
  SELECT CASE WHEN usage IS NOT NULL THEN CAST(1 + 10 * (rank() OVER (ORDER BY usage NULLS LAST) - 1)
              // (SELECT count(usage) FROM u) AS INTEGER) END AS decile, gone FROM u)
SELECT decile, count(*) AS total_users, count(*) FILTER (gone) AS churned_users,
       round(count(*) FILTER (gone) / count(*), 4) AS churn_rate FROM d GROUP BY decile"""


def _rollup(table: str, date: str, value: str) -> str:
    v = f"CAST({_nn(value)} AS DECIMAL(30, 6))"
    return (f"SELECT '{value}' AS measure, user_id, {_ym(date)} AS month, count(*) AS records, CAST(COALESCE(sum({v}), 0) AS DOUBLE) AS total, "
            f"CAST(sum({v}) AS DOUBLE) / count({v}) AS mean, max({_nn(value)}) AS largest FROM {table} GROUP BY ALL")


MONTHLY_ROLLUP_SQL = f"{_rollup('calls', 'call_date', 'duration')} UNION ALL {_rollup('internet', 'session_date', 'mb_used')}"


def _plain(name: str) -> str:
    return f"translate(trim({name}, ' ' || chr(9) || chr(10) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


# Bills once more, with each misspelt plan name corrected in the subscriber table.
MISSED_REVENUE_SQL = f"""
WITH readings AS (
  SELECT user_id, u.plan, min(p.plan_name) AS matched_plan FROM users u LEFT JOIN plans p ON {_plain('u.plan')} = {_plain('p.plan_name')}
  GROUP BY ALL),
today AS ({BILLED_USER_MONTHS_SQL}),
corrected AS (
  WITH users AS (SELECT user_id, matched_plan AS plan, '' AS city FROM readings)
  SELECT * FROM ({BILLED_USER_MONTHS_SQL}))
SELECT t.user_id, t.month, t.plan,
       CASE WHEN r.user_id IS NULL THEN 'unknown subscriber' WHEN t.plan IS NULL OR {_plain('t.plan')} = '' THEN 'no plan'
            WHEN r.matched_plan IS NOT NULL THEN 'misspelt plan' ELSE 'no tariff' END AS reason,
       r.matched_plan, CASE WHEN r.matched_plan IS NOT NULL THEN c.monthly_revenue END AS missed_revenue
FROM today t LEFT JOIN readings r ON r.user_id = t.user_id
JOIN corrected c ON c.user_id = t.user_id AND c.month IS NOT DISTINCT FROM t.month
WHERE t.plan IS NULL OR t.plan NOT IN (SELECT plan_name FROM plans)"""


REVENUE_CHANGE_CAUSES_SQL = _billed() + """,
  b AS (
    SELECT user_id, plan, CAST(month || '-01' AS DATE) AS m, usd_monthly_pay AS fee, excess_minutes * usd_per_minute AS x,
           excess_messages * usd_per_message AS y, excess_data_gb * usd_per_gb AS z
    FROM billed WHERE month IS NOT NULL AND plan IN (SELECT plan_name FROM plans)),
  grid AS (
    SELECT plan, CAST(unnest(generate_series(min(m), (SELECT max(m) FROM b), INTERVAL 1 MONTH)) AS DATE) AS m FROM b GROUP BY plan),
  pairs AS (
    SELECT g.plan, g.m, n.user_id AS now_id, p.user_id AS previous_id, n.fee + n.x + n.y + n.z AS now_bill,
           p.fee + p.x + p.y + p.z AS previous_bill, n.x - p.x AS dx, n.y - p.y AS dy, n.z - p.z AS dz,
           EXISTS (SELECT 1 FROM b e WHERE e.user_id = n.user_id AND e.m < n.m) AS earlier
    FROM b n FULL JOIN b p ON n.user_id = p.user_id AND n.m = p.m + INTERVAL 1 MONTH
    RIGHT JOIN grid g ON g.plan = COALESCE(n.plan, p.plan) AND g.m = COALESCE(n.m, p.m + INTERVAL 1 MONTH))
SELECT plan, strftime(m, '%Y-%m') AS month, COALESCE(sum(previous_bill), 0) AS previous_revenue, COALESCE(sum(now_bill), 0) AS revenue,
       COALESCE(sum(now_bill) FILTER (previous_id IS NULL AND NOT earlier), 0) AS joined,
       COALESCE(sum(now_bill) FILTER (previous_id IS NULL AND earlier), 0) AS returned,
       COALESCE(-sum(previous_bill) FILTER (now_id IS NULL), 0) AS lost, COALESCE(sum(dx), 0) AS minutes_change,
       COALESCE(sum(dy), 0) AS messages_change, COALESCE(sum(dz), 0) AS data_change
FROM pairs GROUP BY plan, m"""


TARIFF_SCENARIOS_SQL = _billed() + """,
  f AS (SELECT unnest([0.8, 0.9, 1.0, 1.1, 1.2])::DOUBLE AS f),
  scenarios AS (SELECT plan_name AS changed_plan, a.f AS fee_factor, b.f AS gb_factor FROM plans, f a, f b),
  offers AS (
    SELECT s.*, p.plan_name, minutes_included, messages_included, mb_per_month_included, usd_per_minute, usd_per_message,
           usd_monthly_pay * CASE WHEN plan_name = changed_plan THEN fee_factor ELSE 1 END AS fee,
           usd_per_gb * CASE WHEN plan_name = changed_plan THEN gb_factor ELSE 1 END AS gb FROM scenarios s, plans p),
  totals AS (
    SELECT changed_plan, fee_factor, gb_factor, o.plan_name, b.user_id, b.plan, sum(CAST(round_even((fee
             + greatest(total_minutes - o.minutes_included, 0) * o.usd_per_minute
             + greatest(messages_sent - o.messages_included, 0) * o.usd_per_message
             + greatest((data_volume_mb - o.mb_per_month_included) / 1024.0, 0) * gb) * 100, 0) AS BIGINT)) AS cents
    FROM billed b, offers o WHERE b.plan IN (SELECT plan_name FROM plans) GROUP BY ALL),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY changed_plan, fee_factor, gb_factor, user_id ORDER BY cents, plan_name <> plan, plan_name) AS place
    FROM totals)
SELECT changed_plan, fee_factor, gb_factor, sum(cents) FILTER (plan_name = plan) / 100 AS revenue_if_stay,
       sum(cents) FILTER (place = 1) / 100 AS revenue_if_switch,
       count(*) FILTER (plan_name = plan AND plan = changed_plan) AS subscribers_now,
       count(*) FILTER (place = 1 AND plan_name = changed_plan) AS subscribers_then
FROM ranked GROUP BY ALL"""
