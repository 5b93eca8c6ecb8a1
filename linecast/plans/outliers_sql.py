"""Reference SQL (DuckDB dialect) for the outlier jobs: Tukey hinges from
ranks, not interpolated percentiles."""

_HOURLY_CELLS = """
cells AS (
  SELECT x.* FROM (
    SELECT whse, equipment, avail_date AS date, avail_hour AS hour, CAST(sum(lines) AS BIGINT) AS lines
    FROM loose_volume
    WHERE equipment IS NOT NULL AND avail_hour BETWEEN 6 AND 16 AND avail_date <= DATE '2018-09-30'
    GROUP BY ALL) x
  WHERE x.lines IS NOT NULL AND x.date IN (SELECT date FROM workday_calendar))"""

_STATS = """
ranked_{name} AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY lines) AS r, count(*) OVER (PARTITION BY {keys}) AS n
  FROM {rows}),
stats_{name} AS (
  SELECT {keys}, any_value(n) AS n,
    avg(lines) FILTER (WHERE r = floor((n + 1) / 2.0) OR r = ceil((n + 1) / 2.0)) AS median,
    avg(lines) FILTER (WHERE r = floor(floor((n + 3) / 2.0) / 2.0) OR r = ceil(floor((n + 3) / 2.0) / 2.0)) AS lower_hinge,
    avg(lines) FILTER (WHERE r = n + 1 - ceil(floor((n + 3) / 2.0) / 2.0) OR r = n + 1 - floor(floor((n + 3) / 2.0) / 2.0)) AS upper_hinge
  FROM ranked_{name} GROUP BY {keys}),
fenced_{name} AS (
  SELECT *, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
            upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence
  FROM stats_{name})"""

_HOURLY = f"""
{_HOURLY_CELLS.strip()},
{_STATS.format(name="h", keys="whse, equipment, hour", rows="cells").strip()},
hourly_outliers AS (
  SELECT c.whse, c.equipment, c.date, c.hour, c.lines, f.lower_fence, f.upper_fence
  FROM cells c JOIN fenced_h f USING (whse, equipment, hour)
  WHERE c.lines < f.lower_fence OR c.lines > f.upper_fence)"""

_DAILY = f"""
days AS (
  SELECT whse, ship_date AS date, lines FROM (
    SELECT *, row_number() OVER (PARTITION BY whse, ship_date ORDER BY loaded_at DESC) AS rn FROM shipped_lines)
  WHERE rn = 1 AND lines IS NOT NULL AND ship_date <= DATE '2018-09-30'
    AND ship_date IN (SELECT date FROM workday_calendar)),
{_STATS.format(name="d", keys="whse", rows="days").strip()},
daily_outliers AS (
  SELECT d.whse, d.date, d.lines, f.lower_fence, f.upper_fence
  FROM days d JOIN fenced_d f USING (whse)
  WHERE d.lines < f.lower_fence OR d.lines > f.upper_fence)"""

HOURLY_BOX_STATS = f"""
WITH {_HOURLY_CELLS.strip()},
{_STATS.format(name="h", keys="whse, equipment, hour", rows="cells").strip()}
SELECT whse, equipment, hour, n, median, lower_hinge, upper_hinge, lower_fence, upper_fence FROM fenced_h
"""

DETECT_HOURLY_OUTLIERS = f"WITH {_HOURLY.strip()} SELECT * FROM hourly_outliers"

DETECT_DAILY_OUTLIERS = f"WITH {_DAILY.strip()} SELECT * FROM daily_outliers"

REFRESH_OUTLIER_HOURS = f"""
WITH {_HOURLY.strip()},
listed AS (SELECT DISTINCT whse, equipment, out_date AS date, out_hour AS hour FROM loose_outliers)
SELECT *, 'listed' AS source FROM listed
UNION ALL
SELECT DISTINCT whse, equipment, date, hour, 'detected' FROM hourly_outliers o
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.whse = o.whse AND l.equipment = o.equipment
                  AND l.date = o.date AND l.hour = o.hour)
"""

REFRESH_OUTLIER_DATES = f"""
WITH {_DAILY.strip()},
listed AS (SELECT DISTINCT whse, outlier_date AS date FROM outlier_dates)
SELECT *, 'listed' AS source FROM listed
UNION ALL
SELECT DISTINCT whse, date, 'detected' FROM daily_outliers o
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.whse = o.whse AND l.date = o.date)
"""
