"""Reference SQL (DuckDB dialect) for the input-preparation jobs.

Each constant states, over views named like the tables, what the job of the
same name returns; tests run both and compare.  DuckDB's ``dayofweek`` is
one lower than Spark's and its integer sums are HUGEINT, hence the casts.
"""

_FEATURES = ("workday, month_week, weekday, month_day, month, year, "
             "before_holiday, after_holiday, before_christmas, after_christmas")
_C_FEATURES = ", ".join(f"c.{f.strip()}" for f in _FEATURES.split(","))
_REGULAR = "(c.before_holiday + c.after_holiday + c.before_christmas + c.after_christmas) = 0"

_CURRENT_SHIPPED = """
current AS (
  SELECT whse, ship_date, lines, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY whse, ship_date ORDER BY loaded_at DESC) AS rn
    FROM shipped_lines) WHERE rn = 1
)"""

_DAILY_TRAINING = f"""
{_CURRENT_SHIPPED},
training AS (
  SELECT s.whse, s.ship_date AS date, {_C_FEATURES}, s.lines
  FROM current s JOIN workday_calendar c ON c.date = s.ship_date
  WHERE s.lines IS NOT NULL AND s.ship_date < DATE '2018-10-01' AND {_REGULAR}
    AND NOT EXISTS (SELECT 1 FROM outlier_dates o WHERE o.whse = s.whse AND o.outlier_date = s.ship_date)
)"""

_HOURLY_CELLS = """
cells AS (
  SELECT whse, equipment, avail_date AS date, avail_hour AS hour, CAST(sum(lines) AS BIGINT) AS lines
  FROM loose_volume
  WHERE equipment IS NOT NULL AND avail_hour BETWEEN 6 AND 16
  GROUP BY ALL
)"""

_HOURLY_TRAINING = f"""
{_HOURLY_CELLS},
training AS (
  SELECT x.whse, x.equipment, x.date, x.hour, {_C_FEATURES}, x.lines
  FROM cells x JOIN workday_calendar c ON c.date = x.date
  WHERE x.lines IS NOT NULL AND x.date < DATE '2018-10-01' AND {_REGULAR}
    AND NOT EXISTS (SELECT 1 FROM loose_outliers o WHERE o.whse = x.whse AND o.equipment = x.equipment
                    AND o.out_date = x.date AND o.out_hour = x.hour)
)"""

_TIER_DAILY = """
groups AS (SELECT DISTINCT * FROM lines_grouped WHERE tier IS NOT NULL),
tier_daily AS (
  SELECT whse, tier, lines_date AS date, CAST(sum(lines) AS BIGINT) AS lines FROM groups GROUP BY ALL
  UNION ALL
  SELECT whse, 'ALL' AS tier, lines_date AS date, CAST(sum(lines) AS BIGINT) AS lines FROM groups GROUP BY whse, lines_date
)"""

_TIER_TRAINING = f"""
{_TIER_DAILY},
tier_training AS (
  SELECT t.whse, t.tier, t.date, {_C_FEATURES}, t.lines
  FROM tier_daily t JOIN workday_calendar c ON c.date = t.date
  WHERE t.tier IN ('FLOW', 'BIN', 'PALL', 'ALL') AND t.lines IS NOT NULL
    AND t.date BETWEEN DATE '2017-01-01' AND DATE '2018-06-30' AND {_REGULAR}
    AND t.date NOT IN (SELECT exclude_date FROM excluded_dates)
)"""

CALENDAR_FEATURES = """
SELECT date, workday, month_week, weekday, month_day, month, CAST(year(date) AS INT) AS year,
       before_holiday, after_holiday, before_christmas, after_christmas
FROM workday_calendar
"""

REGULAR_WORKDAYS = f"SELECT c.date, {_C_FEATURES} FROM workday_calendar c WHERE {_REGULAR}"

_RULE_CALENDAR = """
days AS (SELECT CAST(d AS DATE) AS date
         FROM generate_series(TIMESTAMP '2013-12-11', TIMESTAMP '2020-01-21', INTERVAL 1 DAY) t(d)),
parts AS (SELECT date, month(date) AS m, day(date) AS dd, dayofweek(date) + 1 AS dow FROM days),
hol AS (
  SELECT date, dow,
    (m = 1 AND dd = 1) OR (m = 5 AND dow = 2 AND dd >= 25) OR (m = 7 AND dd = 4)
    OR (m = 9 AND dow = 2 AND dd <= 7) OR (m = 11 AND dow = 5 AND dd BETWEEN 22 AND 28)
    OR (m = 11 AND dow = 6 AND dd BETWEEN 23 AND 29) AS other,
    (m = 12 AND dd = 25) AS xmas
  FROM parts),
counted AS (
  SELECT date, dow BETWEEN 2 AND 6 AND NOT other AND NOT xmas AS working,
         sum(CAST(other AS INT)) OVER (ORDER BY date) AS n_o, sum(CAST(xmas AS INT)) OVER (ORDER BY date) AS n_x
  FROM hol),
flags AS (
  SELECT date,
    CAST(lead(n_o) OVER (ORDER BY date) - n_o > 0 AS INT) AS before_holiday,
    CAST(n_o - lag(n_o) OVER (ORDER BY date) > 0 AS INT) AS after_holiday,
    CAST(lead(n_x) OVER (ORDER BY date) - n_x > 0 AS INT) AS before_christmas,
    CAST(n_x - lag(n_x) OVER (ORDER BY date) > 0 AS INT) AS after_christmas
  FROM counted WHERE working),
expected AS (
  SELECT date,
    CAST(row_number() OVER (PARTITION BY year(date), month(date) ORDER BY date) AS INT) AS workday,
    CAST(greatest(1, ceil((day(date) + 4 - (dayofweek(date) + 1)) / 7.0)) AS INT) AS month_week,
    CAST(dayofweek(date) + 1 AS INT) AS weekday, CAST(day(date) AS INT) AS month_day,
    CAST(month(date) AS INT) AS month, CAST(year(date) AS INT) AS year,
    before_holiday, after_holiday, before_christmas, after_christmas
  FROM flags WHERE date BETWEEN DATE '2014-01-01' AND DATE '2019-12-31')"""

_OTHER = "AND 29) AS other"
CALENDAR_FROM_HOLIDAYS = "WITH " + _RULE_CALENDAR.strip().replace(
    _OTHER, _OTHER.replace(" AS", " OR (date IN (SELECT exclude_date FROM excluded_dates) AND NOT (m = 12 AND dd = 25)) AS")
) + " SELECT * FROM expected"

_AUDIT_UNION = "\n  UNION ALL\n  ".join(
    f"SELECT s.date, '{f}' AS feature, CAST(s.{f} AS VARCHAR) AS stored, CAST(e.{f} AS VARCHAR) AS expected "
    f"FROM workday_calendar s JOIN expected e USING (date) WHERE s.{f} IS DISTINCT FROM e.{f}"
    for f in [x.strip() for x in _FEATURES.split(",")]
)

AUDIT_WORKDAY_CALENDAR = f"""
WITH {_RULE_CALENDAR}
SELECT * FROM (
  {_AUDIT_UNION}
  UNION ALL
  SELECT date, 'date', strftime(date, '%Y-%m-%d'), NULL FROM workday_calendar WHERE date NOT IN (SELECT date FROM expected)
  UNION ALL
  SELECT date, 'date', NULL, strftime(date, '%Y-%m-%d') FROM expected WHERE date NOT IN (SELECT date FROM workday_calendar)
)
"""

CURRENT_SHIPPED_LINES = f"""
WITH {_CURRENT_SHIPPED.strip()}
SELECT c.whse, c.ship_date, c.lines, c.loaded_at, CAST(v.versions AS INT) AS versions
FROM current c JOIN (SELECT whse, ship_date, count(DISTINCT loaded_at) AS versions FROM shipped_lines GROUP BY ALL) v
USING (whse, ship_date)
"""

HISTORY_ROW_ORDINALS = f"""
WITH {_CURRENT_SHIPPED.strip()}
SELECT whse, ship_date AS date, lines, CAST(row_number() OVER (PARTITION BY whse ORDER BY ship_date) AS INT) AS ordinal
FROM current
"""

DEDUPE_CASE_DEMAND = "SELECT DISTINCT demand_id, item, whse, avail_date, cases, recorded_at FROM case_demand"

VALIDATE_LOOSE_VOLUME = """
SELECT whse, equipment, avail_date, avail_hour, lines, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN equipment IS NULL THEN 'null_equipment' WHEN avail_hour IS NULL THEN 'null_hour'
                 WHEN avail_hour NOT BETWEEN 0 AND 23 THEN 'bad_hour' WHEN lines IS NULL THEN 'null_lines' END AS reason
  FROM loose_volume)
"""

ITEM_DEMAND_COUNTS = """
SELECT item, avail_date AS date, count(DISTINCT demand_id) AS lines FROM case_demand WHERE item IS NOT NULL GROUP BY ALL
"""

HOURLY_VOLUME_SERIES = f"WITH {_HOURLY_CELLS.strip()} SELECT * FROM cells"

HOURLY_VOLUME_SERIES_FOLDED = """
SELECT whse, equipment, avail_date AS date,
       CASE WHEN avail_hour < 6 THEN 6 WHEN avail_hour > 16 THEN 16 ELSE avail_hour END AS hour,
       CAST(sum(lines) AS BIGINT) AS lines
FROM loose_volume WHERE equipment IS NOT NULL AND avail_hour IS NOT NULL GROUP BY ALL
"""

SELECT_VOLUME_SLICE = """
SELECT whse, equipment, avail_date AS date, avail_hour AS hour, CAST(sum(lines) AS BIGINT) AS lines, count(*) AS rows
FROM loose_volume
WHERE whse IN (1, 100) AND equipment IN ('FLOWRACK', 'PALLET') AND avail_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
GROUP BY ALL
"""

TIER_DAILY_SERIES = f"WITH {_TIER_DAILY.strip()} SELECT * FROM tier_daily"

TIER_VOLUME_BY_PATTERN = """
WITH g AS (SELECT DISTINCT * FROM lines_grouped WHERE tier ILIKE 'P%')
SELECT whse, lines_date AS date, CAST(sum(lines) AS BIGINT) AS lines, count(DISTINCT group_id) AS groups FROM g GROUP BY ALL
"""

BACKTEST_TRAINING_SET = f"""
WITH d AS (
  SELECT whse, equipment, avail_date AS date, CAST(sum(lines) AS BIGINT) AS lines
  FROM loose_volume WHERE equipment IS NOT NULL GROUP BY ALL HAVING sum(lines) IS NOT NULL)
SELECT d.whse, d.equipment, d.date, {_C_FEATURES}, d.lines
FROM d JOIN workday_calendar c ON c.date = d.date WHERE {_REGULAR}
"""

DAILY_SHIPPED_TRAINING_SET = f"WITH {_DAILY_TRAINING.strip()} SELECT * FROM training"

HOURLY_TRAINING_SET = f"WITH {_HOURLY_TRAINING.strip()} SELECT * FROM training"

HOURLY_TRAINING_SET_ZERO_FILLED = f"""
WITH {_HOURLY_TRAINING.strip()},
span AS (SELECT whse, equipment, min(date) AS first, max(date) AS last FROM training GROUP BY ALL),
grid AS (
  SELECT s.whse, s.equipment, CAST(d.d AS DATE) AS date, h.hour
  FROM span s, LATERAL (SELECT unnest(generate_series(CAST(s.first AS TIMESTAMP), CAST(s.last AS TIMESTAMP), INTERVAL 1 DAY)) AS d) d,
       forecast_hours h
  WHERE h.hour BETWEEN 6 AND 16)
SELECT g.whse, g.equipment, g.date, g.hour, {_C_FEATURES}, coalesce(t.lines, 0) AS lines
FROM grid g JOIN workday_calendar c ON c.date = g.date
LEFT JOIN training t ON t.whse = g.whse AND t.equipment = g.equipment AND t.date = g.date AND t.hour = g.hour
WHERE {_REGULAR} AND g.date < DATE '2018-10-01'
  AND NOT EXISTS (SELECT 1 FROM loose_outliers o WHERE o.whse = g.whse AND o.equipment = g.equipment
                  AND o.out_date = g.date AND o.out_hour = g.hour)
  AND (t.lines IS NOT NULL OR NOT EXISTS (SELECT 1 FROM loose_volume v WHERE v.whse = g.whse AND v.equipment = g.equipment
                                          AND v.avail_date = g.date AND v.avail_hour = g.hour))
"""

TIER_TRAINING_SET = f"WITH {_TIER_TRAINING.strip()} SELECT * FROM tier_training"

ITEM_DEMAND_LABELS = f"""
WITH items AS (SELECT DISTINCT item FROM case_demand WHERE item IS NOT NULL),
hits AS (SELECT DISTINCT item, avail_date AS date FROM case_demand WHERE item IS NOT NULL)
SELECT i.item, c.date, {_C_FEATURES}, CASE WHEN h.item IS NULL THEN 0 ELSE 1 END AS label
FROM items i CROSS JOIN workday_calendar c
LEFT JOIN hits h ON h.item = i.item AND h.date = c.date
WHERE c.date BETWEEN DATE '2017-01-01' AND DATE '2018-06-30'
"""

DAILY_FORECAST_HORIZON = f"""
WITH {_DAILY_TRAINING.strip()}
SELECT w.whse, c.date, {_C_FEATURES}
FROM (SELECT DISTINCT whse FROM training) w CROSS JOIN workday_calendar c
WHERE c.date BETWEEN DATE '2018-10-01' AND DATE '2018-10-08'
"""

HOURLY_FORECAST_HORIZON = f"""
WITH {_HOURLY_TRAINING.strip()}
SELECT s.whse, s.equipment, c.date, h.hour, {_C_FEATURES}
FROM (SELECT DISTINCT whse, equipment FROM training) s CROSS JOIN workday_calendar c CROSS JOIN forecast_hours h
WHERE c.date BETWEEN DATE '2018-10-01' AND DATE '2018-10-08' AND h.hour BETWEEN 6 AND 16
"""

TIER_FORECAST_HORIZON = f"""
WITH {_TIER_TRAINING.strip()}
SELECT s.whse, s.tier, c.date, {_C_FEATURES}
FROM (SELECT DISTINCT whse, tier FROM tier_training) s CROSS JOIN workday_calendar c
WHERE c.date BETWEEN DATE '2018-07-01' AND DATE '2018-07-31' AND {_REGULAR}
  AND c.date NOT IN (SELECT exclude_date FROM excluded_dates)
"""

ITEM_FORECAST_HORIZON = f"""
SELECT i.item, c.date, {_C_FEATURES}
FROM (SELECT DISTINCT item FROM case_demand WHERE item IS NOT NULL) i CROSS JOIN workday_calendar c
WHERE c.date BETWEEN DATE '2018-07-01' AND DATE '2018-07-31'
"""

_SPLIT = """
binned AS (
  SELECT t.*, CAST(greatest(1, len(list_filter(list_distinct(q.qs), lambda x: x < t.lines))) AS INT) AS bin
  FROM {rows} t JOIN (SELECT {keys}, quantile_cont(lines, [0.0, 0.25, 0.5, 0.75, 1.0]) AS qs FROM {rows} GROUP BY ALL) q
  USING ({keys})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys}, bin ORDER BY md5(concat_ws(':', CAST({seed} AS VARCHAR), CAST(whse AS VARCHAR), CAST(date AS VARCHAR))), date) AS rnk,
         count(*) OVER (PARTITION BY {keys}, bin) AS bin_n
  FROM binned)"""

STRATIFIED_HOLDOUT_SPLIT = f"""
WITH {_DAILY_TRAINING.strip()},
{_SPLIT.format(rows="training", keys="whse", seed="22").strip()}
SELECT whse, date, lines, bin, rnk <= ceil(0.75 * bin_n) AS is_train FROM ranked
"""

CV_FOLD_ASSIGNMENT = f"""
WITH {_TIER_TRAINING.strip()},
seeded AS (SELECT t.*, CAST(s.seed AS INT) AS seed FROM tier_training t CROSS JOIN range(1, 13) s(seed) WHERE t.tier = 'ALL'),
{_SPLIT.format(rows="seeded", keys="whse, seed", seed="seed").strip()}
SELECT whse, seed, date, lines, bin, rnk <= ceil(0.75 * bin_n) AS is_train,
       CASE WHEN rnk <= ceil(0.75 * bin_n) THEN CAST((rnk - 1) % 5 + 1 AS INT) END AS fold
FROM ranked
"""

_GRID = """
grid AS (
  SELECT CAST(row_number() OVER (ORDER BY eta, max_depth, colsample_bytree) AS INT) AS candidate_id, *
  FROM (SELECT CAST(e AS DOUBLE) AS eta, CAST(d AS INT) AS max_depth, CAST(c AS DOUBLE) AS colsample_bytree
        FROM (VALUES (0.01), (0.05), (0.1)) a(e), (VALUES (2), (3), (4)) b(d), (VALUES (0.5), (1.0)) x(c)))"""

EXPAND_MODEL_RUNS = f"""
WITH {_TIER_TRAINING.strip()},
{_GRID.strip()}
SELECT s.whse, CAST(seed.s AS INT) AS seed, g.candidate_id, CAST(fold.f AS INT) AS fold, g.eta, g.max_depth, g.colsample_bytree
FROM (SELECT DISTINCT whse FROM tier_training WHERE tier = 'ALL') s
CROSS JOIN range(1, 13) seed(s) CROSS JOIN grid g CROSS JOIN range(1, 6) fold(f)
"""
