"""Reference SQL (DuckDB dialect) for the jobs over published tier forecasts."""

_CURRENT = """
current AS (
  SELECT whse, fc_date, seed, tier, forecast, published_at FROM (
    SELECT *, row_number() OVER (PARTITION BY whse, fc_date, seed, tier ORDER BY published_at DESC) AS rn
    FROM tier_forecasts) WHERE rn = 1)"""

_ACTUALS = """
groups AS (SELECT DISTINCT * FROM lines_grouped WHERE tier IS NOT NULL),
actuals AS (
  SELECT whse, tier, date, lines AS actual FROM (
    SELECT whse, tier, lines_date AS date, CAST(sum(lines) AS BIGINT) AS lines FROM groups GROUP BY ALL
    UNION ALL
    SELECT whse, 'ALL', lines_date, CAST(sum(lines) AS BIGINT) FROM groups GROUP BY whse, lines_date)
  WHERE lines IS NOT NULL)"""

_BANDS = f"""
{_CURRENT.strip()},
members AS (
  SELECT c.* FROM current c JOIN workday_calendar w ON w.date = c.fc_date
  WHERE c.fc_date BETWEEN DATE '2018-01-01' AND DATE '2018-09-30'
    AND (w.before_holiday + w.after_holiday + w.before_christmas + w.after_christmas) = 0
    AND c.fc_date NOT IN (SELECT exclude_date FROM excluded_dates)
    AND c.forecast IS NOT NULL),
bands AS (
  SELECT whse, fc_date AS date, tier, avg(forecast) AS mean,
         avg(forecast) - 3 * stddev_samp(forecast) AS lower, avg(forecast) + 3 * stddev_samp(forecast) AS upper
  FROM members GROUP BY whse, fc_date, tier)"""

_SCORED = f"""
{_CURRENT.strip()},
{_ACTUALS.strip()},
scored AS (
  SELECT c.whse, c.tier, c.seed, c.fc_date AS date, a.actual, c.forecast,
         c.forecast - a.actual AS delta,
         CASE WHEN a.actual <> 0 THEN (c.forecast - a.actual) / a.actual END AS error_rate,
         abs(CASE WHEN a.actual <> 0 THEN (c.forecast - a.actual) / a.actual END) AS error_rate_abs,
         abs(c.forecast - a.actual) AS abs_error
  FROM current c JOIN actuals a ON a.whse = c.whse AND a.tier = c.tier AND a.date = c.fc_date)"""

_ACCURACY = f"""
{_SCORED.strip()},
accuracy AS (
  SELECT whse, tier, seed, count(*) AS rows, sqrt(avg(delta * delta)) AS rmse, avg(abs(delta)) AS mae,
         avg(error_rate_abs) AS mape, avg(delta) AS bias
  FROM scored WHERE delta IS NOT NULL GROUP BY ALL)"""

CURRENT_TIER_FORECASTS = f"WITH {_CURRENT.strip()} SELECT * FROM current"

EXPORT_TIER_FORECASTS_CSV = f"""
WITH {_CURRENT.strip()}
SELECT whse, tier, CAST(published_at AS DATE) AS run_date,
       CAST(row_number() OVER (PARTITION BY whse, tier, CAST(published_at AS DATE) ORDER BY fc_date, seed) AS INT) AS ordinal,
       fc_date, seed, forecast,
       'forecast_' || tier || '_' || CAST(whse AS VARCHAR) || '_' || strftime(CAST(published_at AS DATE), '%Y-%m-%d') AS run_label
FROM current
"""

SUMMARIZE_TIER_ENSEMBLE = f"WITH {_BANDS.strip()} SELECT whse, date, tier, mean, lower, upper FROM bands"

SCORED_TIER_FORECASTS = f"WITH {_SCORED.strip()} SELECT * FROM scored"

TIER_FORECAST_ACCURACY = f"WITH {_ACCURACY.strip()} SELECT * FROM accuracy"

BEST_SEED_PER_TIER = f"""
WITH {_ACCURACY.strip()}
SELECT whse, tier, seed, rmse, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY whse, tier ORDER BY rmse, seed) AS r FROM accuracy) WHERE r = 1
"""

BAND_COVERAGE = f"""
WITH {_BANDS.strip()},
{_ACTUALS.strip()}
SELECT b.whse, b.tier, count(*) AS days,
       count(*) FILTER (WHERE a.actual BETWEEN b.lower AND b.upper) AS inside,
       count(*) FILTER (WHERE a.actual < b.lower) AS below,
       count(*) FILTER (WHERE a.actual > b.upper) AS above,
       count(*) FILTER (WHERE a.actual BETWEEN b.lower AND b.upper) / count(*) AS coverage
FROM bands b JOIN actuals a ON a.whse = b.whse AND a.tier = b.tier AND a.date = b.date
WHERE b.lower IS NOT NULL AND b.upper IS NOT NULL
GROUP BY b.whse, b.tier
"""

CALIBRATED_TIER_BANDS = f"""
WITH {_BANDS.strip()},
{_ACTUALS.strip()},
errors AS (
  SELECT b.whse, b.tier, b.date, abs(b.mean - a.actual) AS error
  FROM bands b JOIN actuals a ON a.whse = b.whse AND a.tier = b.tier AND a.date = b.date WHERE a.actual IS NOT NULL),
past AS (
  SELECT m.whse, m.tier, m.month, e.error, count(*) OVER (PARTITION BY m.whse, m.tier, m.month) AS n,
         count(*) OVER (PARTITION BY m.whse, m.tier, m.month ORDER BY e.error) AS upto
  FROM (SELECT DISTINCT whse, tier, date_trunc('month', date) AS month FROM bands) m
  JOIN errors e ON e.whse = m.whse AND e.tier = m.tier AND e.date < m.month),
widths AS (SELECT whse, tier, month, max(n) AS n, min(error) FILTER (upto * 10 >= n * 9) AS half_width FROM past GROUP BY ALL)
SELECT b.whse, b.tier, b.date, b.mean, coalesce(w.n, 0) AS past_days, w.half_width,
       b.mean - w.half_width AS lower, b.mean + w.half_width AS upper
FROM bands b LEFT JOIN widths w ON w.whse = b.whse AND w.tier = b.tier AND w.month = date_trunc('month', b.date)
"""
