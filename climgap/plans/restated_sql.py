"""The main queries restated in plain SQL (DuckDB dialect) over the three line tables.

Each constant computes the same rows as the Spark job of the same name, from
the views ``station_lines``, ``reading_lines`` and ``joined_lines``. They are
written independently of the Spark code (row by row, with window functions
instead of pre-aggregation) and serve as a second opinion in the tests.
Means are rounded half away from zero in integer arithmetic, as the jobs do.
"""

from __future__ import annotations

_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'"
_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"


def _readings(temp_start: int, temp_len: int) -> str:
    """Every reading line with its kind and parsed fields, for one temperature slice."""
    return f"""
  rl AS (SELECT line_id, file_name, line, landed_at, regexp_replace(line, '\\r$', '') AS body FROM reading_lines),
  rp AS (
    SELECT *, substr(body, 1, 6) AS station_id, substr(body, 8, 5) AS wban,
           CASE WHEN regexp_full_match(substr(body, 15, 8), '[0-9]{{8}}')
                THEN CAST(try_strptime(substr(body, 15, 8), '%Y%m%d') AS DATE) END AS obs_date,
           regexp_replace(substr(body, {temp_start}, {temp_len}), {_TRIM}) AS temp_text,
           regexp_replace(substr(body, 32, 2), {_TRIM}) AS count_text
    FROM rl),
  rk AS (
    SELECT *, CASE WHEN body = '' THEN 'blank'
                   WHEN starts_with(body, 'STN---') THEN 'header'
                   WHEN length(body) < 33 THEN 'short'
                   WHEN obs_date IS NULL THEN 'bad_date'
                   WHEN NOT regexp_full_match(temp_text, {_NUMBER})
                     OR NOT regexp_full_match(count_text, {_NUMBER}) THEN 'bad_number'
                   {"WHEN temp_text = '9999.9' THEN 'missing'" if temp_len == 6 else ""}
                   ELSE 'data' END AS kind
    FROM rp),
  readings AS (
    SELECT line_id, file_name, landed_at, station_id, wban, obs_date,
           CAST(temp_text AS DECIMAL(10,2)) AS temp,
           CAST(trunc(CAST(count_text AS DECIMAL(10,2))) AS INTEGER) AS n_obs
    FROM rk WHERE kind = 'data')"""


_STATIONS = """
  sf AS (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM station_lines),
  station_rows AS (
    SELECT line_id, f[1] AS station_id, f[2] AS wban, f[3] AS name, f[4] AS country, f[5] AS state,
           f[6] AS lat, f[7] AS lon
    FROM sf WHERE len(f) >= 7 AND f[1] <> 'USAF'),
  kept AS (SELECT line_id, station_id, state FROM station_rows WHERE country = '{country}' AND state <> '')"""


def _mean(s: str, w: str) -> str:
    """Half-up mean in hundredths (an integer) from hundredth sums ``s`` and weight ``w``."""
    return (f"CASE WHEN {w} <> 0 THEN ((2 * abs({s}) + abs({w})) // (2 * abs({w})))"
            f" * (CASE WHEN ({s} < 0) <> ({w} < 0) THEN -1 ELSE 1 END) END")


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_NARROW = _readings(27, 4)
_FULL = _readings(25, 6)
_KEPT_US = _STATIONS.format(country="US")

_JOINED = """
  joined AS (SELECT r.obs_date, r.temp, r.n_obs, k.state, r.station_id, r.landed_at
             FROM readings r JOIN kept k ON r.station_id = k.station_id)"""

_MONTHLY = """
  monthly AS (
    SELECT state, year(obs_date) AS year, month(obs_date) AS month,
           {mean} AS mean_h
    FROM joined GROUP BY ALL)""".format(mean=_mean("sum(CAST(temp * 100 AS HUGEINT) * n_obs)", "sum(n_obs)"))

_MONTH_NAMES = ("['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER',"
                "'OCTOBER','NOVEMBER','DECEMBER']")


def _ranking_from(means: str) -> str:
    """Extremes by window and the ranking, from a CTE ``{means}(state, year, month, mean_h)``."""
    return f""",
  lo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY mean_h, year, month) AS r
                        FROM {means} WHERE mean_h IS NOT NULL) WHERE r = 1),
  hi AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY mean_h DESC, year, month) AS r
                        FROM {means} WHERE mean_h IS NOT NULL) WHERE r = 1)
SELECT lo.state, {_MONTH_NAMES}[lo.month] AS low_month, lo.mean_h / 100.0 AS low_temp,
       {_MONTH_NAMES}[hi.month] AS high_month, hi.mean_h / 100.0 AS high_temp,
       (hi.mean_h - lo.mean_h) / 100.0 AS gap,
       CAST(row_number() OVER (ORDER BY hi.mean_h - lo.mean_h, lo.state) AS INTEGER) AS position
FROM lo JOIN hi ON lo.state = hi.state"""


STATE_GAP_RANKING = _with(_NARROW, _KEPT_US, _JOINED, _MONTHLY) + _ranking_from("monthly")

STATE_GAP_RANKING_FULL_TEMPERATURE = _with(_FULL, _KEPT_US, _JOINED, _MONTHLY) + _ranking_from("monthly")

REGION_GAP_RANKING_FOR_COUNTRY = _with(_NARROW, _STATIONS.format(country="CA"), _JOINED, _MONTHLY) + \
    _ranking_from("monthly")

MONTHLY_WEIGHTED_MEANS = _with(_NARROW, _KEPT_US, _JOINED, _MONTHLY) + \
    "\nSELECT state, year, month, mean_h / 100.0 AS mean_temp FROM monthly"

POOLED_MONTHLY_MEANS = _with(_NARROW, _KEPT_US, _JOINED) + f"""
SELECT state, month(obs_date) AS month,
       ({_mean("sum(CAST(temp * 100 AS HUGEINT) * n_obs)", "sum(n_obs)")}) / 100.0 AS mean_temp
FROM joined GROUP BY ALL"""

STATE_ANNUAL_MEANS = _with(_NARROW, _KEPT_US, _JOINED) + f"""
SELECT state, year(obs_date) AS year,
       ({_mean("sum(CAST(temp * 100 AS HUGEINT) * n_obs)", "sum(n_obs)")}) / 100.0 AS mean_temp
FROM joined GROUP BY ALL"""

STATE_DAILY_MEANS = _with(_NARROW, _KEPT_US, _JOINED) + f"""
SELECT state, obs_date, count(*) AS n_rows,
       ({_mean("sum(CAST(temp * 100 AS HUGEINT) * n_obs)", "sum(n_obs)")}) / 100.0 AS mean_temp
FROM joined GROUP BY ALL"""

STATE_TEMPERATURE_RANGE = _with(_NARROW, _KEPT_US, _JOINED, _MONTHLY) + """
SELECT state, (max(mean_h) - min(mean_h)) / 100.0 AS gap FROM monthly WHERE mean_h IS NOT NULL GROUP BY state"""

STATION_MONTHLY_MEANS = _with(_FULL) + f"""
SELECT station_id, year(obs_date) AS year, month(obs_date) AS month, count(*) AS n_lines,
       sum(n_obs) AS weight,
       ({_mean("sum(CAST(temp * 100 AS HUGEINT) * n_obs)", "sum(n_obs)")}) / 100.0 AS mean_temp
FROM readings GROUP BY ALL"""

STATE_YEAR_READING_VOLUME = _with(_NARROW, _KEPT_US, _JOINED) + """
SELECT state, year(obs_date) AS year, count(*) AS n_rows, sum(n_obs) AS total_weight,
       count(*) FILTER (WHERE n_obs = 0) AS zero_weight_rows
FROM joined GROUP BY ALL"""

FROST_AND_HEAT_DAYS = _with(_FULL, _KEPT_US, _JOINED) + """
SELECT state, year(obs_date) AS year, count(*) AS n_rows, count(*) FILTER (WHERE temp <= 32) AS frost_rows,
       count(*) FILTER (WHERE temp >= 90) AS heat_rows
FROM joined GROUP BY ALL"""

PARSE_STATION_LIST = _with(_KEPT_US) + "\nSELECT * FROM station_rows"

US_STATIONS_WITH_STATE = _with(_KEPT_US) + "\nSELECT * FROM kept"

MALFORMED_STATION_LINES = _with(_KEPT_US) + """
SELECT line_id, line, CASE WHEN len(f) < 7 THEN 'too_few_fields' ELSE 'header' END AS reason
FROM sf WHERE len(f) < 7 OR f[1] = 'USAF'"""

PARSE_READING_LINES = _with(_NARROW) + """
SELECT line_id, file_name, station_id, wban, obs_date, CAST(temp AS DOUBLE) AS temp, n_obs FROM readings"""

PARSE_READING_LINES_FULL = _with(_FULL) + """
SELECT line_id, file_name, station_id, wban, obs_date, CAST(temp AS DOUBLE) AS temp, n_obs FROM readings"""

MALFORMED_READING_LINES = _with(_NARROW) + """
SELECT line_id, file_name, line, kind AS reason FROM rk WHERE kind IN ('short', 'bad_date', 'bad_number')"""

ORPHAN_READING_STATIONS = _with(_NARROW, _KEPT_US) + """
SELECT station_id, count(*) AS n_lines, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM readings WHERE station_id NOT IN (SELECT station_id FROM kept) GROUP BY station_id"""

STATIONS_WITHOUT_READINGS = _with(_NARROW, _KEPT_US) + """
SELECT station_id, state, count(*) AS n_listings FROM kept
WHERE station_id NOT IN (SELECT station_id FROM readings) GROUP BY ALL"""

DUPLICATE_STATION_IDS = _with(_KEPT_US) + """
SELECT station_id, count(*) AS n_lines, list_sort(list_distinct(list(state))) AS states,
       count(*) FILTER (WHERE country = 'US' AND state <> '') AS n_us_with_state
FROM station_rows GROUP BY station_id HAVING count(*) > 1"""

STATIONS_PER_REGION = _with(_KEPT_US) + """
SELECT country, state, count(*) AS n_lines, count(DISTINCT station_id) AS n_ids FROM station_rows GROUP BY ALL"""

STATION_YEAR_COVERAGE = _with(_NARROW) + """
SELECT station_id, wban, year, n_lines, n_days,
       n_days / (CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END) AS coverage
FROM (SELECT station_id, wban, year(obs_date) AS year, count(*) AS n_lines, count(DISTINCT obs_date) AS n_days
      FROM readings GROUP BY ALL)"""

MISFILED_READINGS = _with(_NARROW) + """
SELECT line_id, file_name, CAST(substr(file_name, 1, 4) AS INTEGER) AS file_year, station_id, obs_date
FROM readings WHERE year(obs_date) <> CAST(substr(file_name, 1, 4) AS INTEGER)"""

LATE_ARRIVALS = _with(_NARROW) + """
SELECT line_id, file_name, station_id, obs_date, landed_at,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - obs_date AS INTEGER) AS days_late
FROM readings WHERE CAST(timezone('UTC', landed_at) AS DATE) - obs_date > 2"""

CONFLICTING_REDELIVERIES = _with(_FULL) + """
SELECT station_id, wban, obs_date, count(*) AS n_lines, count(DISTINCT temp) AS n_values,
       CAST(min(temp) AS DOUBLE) AS min_temp, CAST(max(temp) AS DOUBLE) AS max_temp,
       CAST(arg_max(temp, (epoch_us(landed_at), line_id)) AS DOUBLE) AS latest_temp
FROM readings GROUP BY ALL HAVING count(DISTINCT temp) >= 2"""

LATEST_READING_PER_STATION_DAY = _with(_FULL) + """
SELECT station_id, wban, obs_date, line_id, CAST(temp AS DOUBLE) AS temp, n_obs FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, wban, obs_date ORDER BY landed_at DESC, line_id DESC) AS r
  FROM readings) WHERE r = 1"""

JOIN_FANOUT_BY_STATION = _with(_NARROW, _KEPT_US) + """,
  r AS (SELECT station_id, count(*) AS n_readings FROM readings GROUP BY ALL),
  s AS (SELECT station_id, count(*) AS n_station_rows FROM kept GROUP BY ALL)
SELECT station_id, n_readings, n_station_rows, n_readings * n_station_rows AS n_joined,
       n_readings * n_station_rows / sum(n_readings * n_station_rows) OVER () AS share
FROM r JOIN s USING (station_id)"""

STATION_JOIN_STAGE = _with(_NARROW, _KEPT_US, _JOINED) + """
SELECT obs_date, CAST(temp AS DOUBLE) AS temp, n_obs, state, station_id FROM joined"""

_SAVED = r"""
  jf AS (SELECT line_id, file_name, string_split(regexp_replace(regexp_replace(line, '\s+', ',', 'g'), ',+$', ''), ',') AS f
         FROM joined_lines),
  saved AS (
    SELECT line_id, file_name, CAST(try_strptime(f[1], '%Y%m%d') AS DATE) AS obs_date,
           CAST(f[2] AS DECIMAL(10,2)) AS temp, CAST(f[3] AS DECIMAL(12,2)) AS n_obs, f[4] AS state, f[5] AS station_id
    FROM jf
    WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]{8}') AND try_strptime(f[1], '%Y%m%d') IS NOT NULL
      AND regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
      AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))"""

_SAVED_MONTHLY = """
  saved_monthly AS (
    SELECT state, year(obs_date) AS year, month(obs_date) AS month, {mean} AS mean_h
    FROM saved GROUP BY ALL)""".format(
    mean=_mean("sum(CAST(temp * 100 AS HUGEINT) * CAST(n_obs * 100 AS HUGEINT))", "sum(CAST(n_obs * 100 AS HUGEINT))"))

PARSE_SAVED_JOIN = _with(_SAVED) + """
SELECT line_id, file_name, obs_date, CAST(temp AS DOUBLE) AS temp, CAST(n_obs AS DOUBLE) AS n_obs, state, station_id
FROM saved"""

MONTHLY_MEAN_STAGE = _with(_SAVED, _SAVED_MONTHLY) + f"""
SELECT state, year, month, {_MONTH_NAMES}[month] AS month_name, mean_h / 100.0 AS mean_temp FROM saved_monthly"""

RESUME_FROM_SAVED_JOIN = _with(_SAVED, _SAVED_MONTHLY) + _ranking_from("saved_monthly")

COMBINED_YEARS_RANKING = _with(_NARROW, _KEPT_US, _JOINED, _SAVED) + """,
  both_rows AS (
    SELECT state, obs_date, CAST(temp * 100 AS HUGEINT) AS t, CAST(n_obs * 100 AS HUGEINT) AS n FROM joined
    UNION ALL
    SELECT state, obs_date, CAST(temp * 100 AS HUGEINT), CAST(n_obs * 100 AS HUGEINT) FROM saved),
  combined AS (
    SELECT state, year(obs_date) AS year, month(obs_date) AS month, {mean} AS mean_h FROM both_rows GROUP BY ALL)
""".format(mean=_mean("sum(t * n)", "sum(n)")) + _ranking_from("combined")


_POOLED = """
  pooled AS (
    SELECT state, month(obs_date) AS month, 0 AS year, {mean} AS mean_h
    FROM joined GROUP BY ALL)""".format(mean=_mean("sum(CAST(temp * 100 AS HUGEINT) * n_obs)", "sum(n_obs)"))

_SHORT = "regexp_replace(printf('%.2f', {x} / 100.0), '0$', '')"

STATE_EXTREMES = _with(_NARROW, _KEPT_US, _JOINED, _MONTHLY) + _ranking_from("monthly").replace(
    ",\n       CAST(row_number() OVER (ORDER BY hi.mean_h - lo.mean_h, lo.state) AS INTEGER) AS position", "")

STATE_LOWEST_MONTH = _with(_NARROW, _KEPT_US, _JOINED, _MONTHLY) + """
SELECT state, year AS low_year, month AS low_month, mean_h / 100.0 AS low_temp FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY mean_h, year, month) AS r
  FROM monthly WHERE mean_h IS NOT NULL) WHERE r = 1"""

STATE_HIGHEST_MONTH = _with(_NARROW, _KEPT_US, _JOINED, _MONTHLY) + """
SELECT state, year AS high_year, month AS high_month, mean_h / 100.0 AS high_temp FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY mean_h DESC, year, month) AS r
  FROM monthly WHERE mean_h IS NOT NULL) WHERE r = 1"""

STATE_GAP_RANKING_POOLED = _with(_NARROW, _KEPT_US, _JOINED, _POOLED) + """,
  lo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY mean_h, month) AS r
                        FROM pooled WHERE mean_h IS NOT NULL) WHERE r = 1),
  hi AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY mean_h DESC, month) AS r
                        FROM pooled WHERE mean_h IS NOT NULL) WHERE r = 1)
SELECT lo.state,
       printf('%.2f', hi.mean_h / 100.0) || ', ' || strftime(make_date(2000, hi.month, 1), '%B') AS highest,
       printf('%.2f', lo.mean_h / 100.0) || ', ' || strftime(make_date(2000, lo.month, 1), '%B') AS lowest,
       (hi.mean_h - lo.mean_h) / 100.0 AS gap,
       CAST(row_number() OVER (ORDER BY hi.mean_h - lo.mean_h, lo.state) AS INTEGER) AS position
FROM lo JOIN hi ON lo.state = hi.state"""

STATE_YEAR_GAP_RANKING = _with(_NARROW, _KEPT_US, _JOINED, _MONTHLY) + """,
  lo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, year ORDER BY mean_h, month) AS r
                        FROM monthly WHERE mean_h IS NOT NULL) WHERE r = 1),
  hi AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, year ORDER BY mean_h DESC, month) AS r
                        FROM monthly WHERE mean_h IS NOT NULL) WHERE r = 1)
SELECT lo.year, lo.state, lo.month AS low_month, lo.mean_h / 100.0 AS low_temp, hi.month AS high_month,
       hi.mean_h / 100.0 AS high_temp, (hi.mean_h - lo.mean_h) / 100.0 AS gap,
       CAST(row_number() OVER (PARTITION BY lo.year ORDER BY hi.mean_h - lo.mean_h, lo.state) AS INTEGER) AS position
FROM lo JOIN hi ON lo.state = hi.state AND lo.year = hi.year"""

WARMEST_MONTHS_TOP3 = _with(_NARROW, _KEPT_US, _JOINED, _POOLED) + """
SELECT state, rank, month, mean_h / 100.0 AS mean_temp FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY mean_h DESC, month) AS INTEGER) AS rank
  FROM pooled WHERE mean_h IS NOT NULL) WHERE rank <= 3"""

STATE_RANK_PER_MONTH = _with(_NARROW, _KEPT_US, _JOINED, _POOLED) + """
SELECT month, state, mean_h / 100.0 AS mean_temp,
       CAST(row_number() OVER (PARTITION BY month ORDER BY mean_h DESC, state) AS INTEGER) AS position,
       CAST(count(*) OVER (PARTITION BY month) AS INTEGER) AS n_states
FROM pooled WHERE mean_h IS NOT NULL"""

MONTHLY_ANOMALIES = _with(_NARROW, _KEPT_US, _JOINED, _MONTHLY, _POOLED) + """
SELECT m.state, m.year, m.month, m.mean_h / 100.0 AS mean_temp, p.mean_h / 100.0 AS normal,
       (m.mean_h - p.mean_h) / 100.0 AS anomaly
FROM monthly m JOIN pooled p ON m.state = p.state AND m.month = p.month
WHERE m.mean_h IS NOT NULL AND p.mean_h IS NOT NULL"""

YEAR_OVER_YEAR_CHANGE = _with(_NARROW, _KEPT_US, _JOINED, _MONTHLY) + """
SELECT a.state, a.year, a.month, a.mean_h / 100.0 AS mean_temp, b.mean_h / 100.0 AS prev_mean,
       (a.mean_h - b.mean_h) / 100.0 AS change
FROM monthly a JOIN monthly b ON a.state = b.state AND a.month = b.month AND b.year = a.year - 1
WHERE a.mean_h IS NOT NULL AND b.mean_h IS NOT NULL"""

STATE_MONTH_PROFILE = _with(_NARROW, _KEPT_US, _JOINED, _POOLED) + """
SELECT state, """ + ", ".join(
    f"max(CASE WHEN month = {i} THEN mean_h / 100.0 END) AS {m}"
    for i, m in enumerate(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"], 1)
) + """
FROM pooled GROUP BY state HAVING count(mean_h) > 0"""

STATION_CLIMATE_NORMALS = _with(_FULL) + f"""
SELECT station_id, month(obs_date) AS month,
       ({_mean("sum(CAST(temp * 100 AS HUGEINT) * n_obs)", "sum(n_obs)")}) / 100.0 AS normal,
       CAST(count(DISTINCT year(obs_date)) AS INTEGER) AS n_years, count(*) AS n_rows
FROM readings GROUP BY ALL"""

STATION_ROLLING_7DAY_MEAN = _with(_FULL) + """,
  daily AS (SELECT station_id, obs_date, count(*) AS n, sum(n_obs) AS w, sum(temp * n_obs) AS s
            FROM readings GROUP BY ALL)
SELECT a.station_id, a.obs_date, sum(b.n) AS n_rows, sum(b.w) AS weight,
       CASE WHEN sum(b.w) <> 0 THEN CAST(sum(b.s) AS DOUBLE) / sum(b.w) END AS mean_7d
FROM daily a JOIN daily b ON a.station_id = b.station_id AND b.obs_date BETWEEN a.obs_date - 6 AND a.obs_date
GROUP BY a.station_id, a.obs_date"""

STATION_GAP_RANKING = _with(_FULL) + f""",
  sm AS (SELECT station_id, year(obs_date) AS year, month(obs_date) AS month,
                {_mean("sum(CAST(temp * 100 AS HUGEINT) * n_obs)", "sum(n_obs)")} AS mean_h
         FROM readings GROUP BY ALL),
  lo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY mean_h, year, month) AS r
                        FROM sm WHERE mean_h IS NOT NULL) WHERE r = 1),
  hi AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY mean_h DESC, year, month) AS r
                        FROM sm WHERE mean_h IS NOT NULL) WHERE r = 1)
SELECT lo.station_id, lo.year AS low_year, lo.month AS low_month, lo.mean_h / 100.0 AS low_temp,
       hi.year AS high_year, hi.month AS high_month, hi.mean_h / 100.0 AS high_temp,
       (hi.mean_h - lo.mean_h) / 100.0 AS gap,
       row_number() OVER (ORDER BY hi.mean_h - lo.mean_h, lo.station_id) AS position
FROM lo JOIN hi USING (station_id)"""

DEDUPLICATED_STATE_GAP_RANKING = _with(_FULL, _KEPT_US) + """,
  latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, wban, obs_date
                                                         ORDER BY landed_at DESC, line_id DESC) AS rn
                            FROM readings) WHERE rn = 1),
  pairs AS (SELECT DISTINCT station_id, state FROM kept),
  joined AS (SELECT l.obs_date, l.temp, l.n_obs, p.state FROM latest l JOIN pairs p USING (station_id)),""" + \
    _MONTHLY + _ranking_from("monthly")

ON_TIME_DAILY_STATE_MEANS = _with(_NARROW, _KEPT_US, _JOINED) + f""",
  flagged AS (SELECT *, epoch_us(landed_at) < epoch_us(CAST(obs_date + 8 AS TIMESTAMP)) AS on_time FROM joined)
SELECT state, obs_date, count(*) FILTER (WHERE on_time) AS n_rows, count(*) FILTER (WHERE NOT on_time) AS late_rows,
       ({_mean("sum(CAST(temp * 100 AS HUGEINT) * n_obs) FILTER (WHERE on_time)",
               "sum(n_obs) FILTER (WHERE on_time)")}) / 100.0 AS mean_temp
FROM flagged GROUP BY ALL HAVING count(*) FILTER (WHERE on_time) > 0"""

TEMPERATURE_LAYOUT_DISAGREEMENT = _with(_NARROW) + rf""",
  both_reads AS (
    SELECT r.line_id, r.station_id, r.obs_date, CAST(r.temp AS DOUBLE) AS narrow_temp,
           regexp_replace(substr(k.body, 25, 6), {_TRIM}) AS ft
    FROM readings r JOIN rk k USING (line_id)),
  typed AS (SELECT *, CASE WHEN ft <> '9999.9' AND regexp_full_match(ft, {_NUMBER})
                           THEN CAST(CAST(ft AS DECIMAL(10,2)) AS DOUBLE) END AS full_temp FROM both_reads)
SELECT line_id, station_id, obs_date, narrow_temp, full_temp FROM typed
WHERE full_temp IS NULL OR full_temp <> narrow_temp"""

MISSING_TEMPERATURE_BY_STATION = _with(_NARROW) + rf"""
SELECT station_id, year(obs_date) AS year, count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_replace(substr(body, 25, 6), {_TRIM}) = '9999.9') AS n_missing,
       count(*) FILTER (WHERE regexp_replace(substr(body, 25, 6), {_TRIM}) = '9999.9') / count(*) AS missing_share
FROM rk WHERE kind = 'data' GROUP BY ALL"""

READING_FILE_PROFILE = _with(_NARROW) + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind IN ('short', 'bad_date', 'bad_number')) AS malformed_lines,
       count(*) FILTER (WHERE kind = 'data') AS data_lines,
       count(DISTINCT station_id) FILTER (WHERE kind = 'data') AS stations,
       min(obs_date) FILTER (WHERE kind = 'data') AS first_date, max(obs_date) FILTER (WHERE kind = 'data') AS last_date,
       count(*) FILTER (WHERE kind = 'data' AND year(obs_date) <> CAST(substr(file_name, 1, 4) AS INTEGER))
         AS misfiled_lines
FROM rk GROUP BY file_name"""

APPROX_TEMPERATURE_QUANTILES = _with(_FULL, _KEPT_US, _JOINED) + """,
  ranked AS (SELECT state, month(obs_date) AS month, CAST(temp AS DOUBLE) AS t,
                    row_number() OVER (PARTITION BY state, month(obs_date) ORDER BY temp) AS i,
                    count(*) OVER (PARTITION BY state, month(obs_date)) AS n
             FROM joined)
SELECT state, month, any_value(n) AS n, min(t) FILTER (WHERE i >= 0.1 * n) AS p10,
       min(t) FILTER (WHERE i >= 0.5 * n) AS p50, min(t) FILTER (WHERE i >= 0.9 * n) AS p90
FROM ranked GROUP BY state, month"""

_SAVED_RANKING = _with(_SAVED, _SAVED_MONTHLY) + _ranking_from("saved_monthly")

STATE_EXTREMES_STAGE = _SAVED_RANKING.replace(
    ",\n       CAST(row_number() OVER (ORDER BY hi.mean_h - lo.mean_h, lo.state) AS INTEGER) AS position", "")

GAP_SORT_STAGE = _with(_SAVED, _SAVED_MONTHLY) + """,
  lo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY mean_h, year, month) AS r
                        FROM saved_monthly WHERE mean_h IS NOT NULL) WHERE r = 1),
  hi AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY mean_h DESC, year, month) AS r
                        FROM saved_monthly WHERE mean_h IS NOT NULL) WHERE r = 1)
SELECT CAST(row_number() OVER (ORDER BY hi.mean_h - lo.mean_h, lo.state) AS INTEGER) AS line_no,
       lo.state || chr(9) || """ + _MONTH_NAMES + "[lo.month] || ',' || " + _SHORT.format(x="lo.mean_h") + \
    " || ',' || " + _MONTH_NAMES + "[hi.month] || ',' || " + _SHORT.format(x="hi.mean_h") + " || ',' || " + \
    _SHORT.format(x="(hi.mean_h - lo.mean_h)") + """ AS line
FROM lo JOIN hi USING (state)"""

RANKING_CHANGE_BETWEEN_PERIODS = _with(_NARROW, _KEPT_US, _JOINED, _MONTHLY, _SAVED, _SAVED_MONTHLY) + """,
  ranks AS (
    SELECT 'later' AS period, state, gap, row_number() OVER (PARTITION BY 'x' ORDER BY gap, state) AS position FROM (
      SELECT state, max(mean_h) - min(mean_h) AS gap FROM monthly WHERE mean_h IS NOT NULL GROUP BY state)
    UNION ALL
    SELECT 'earlier', state, gap, row_number() OVER (ORDER BY gap, state) FROM (
      SELECT state, max(mean_h) - min(mean_h) AS gap FROM saved_monthly WHERE mean_h IS NOT NULL GROUP BY state))
SELECT coalesce(e.state, l.state) AS state, CAST(e.position AS INTEGER) AS earlier_position,
       e.gap / 100.0 AS earlier_gap, CAST(l.position AS INTEGER) AS later_position, l.gap / 100.0 AS later_gap,
       CAST(l.position - e.position AS INTEGER) AS position_change
FROM (SELECT * FROM ranks WHERE period = 'earlier') e
FULL OUTER JOIN (SELECT * FROM ranks WHERE period = 'later') l ON e.state = l.state"""

DELIVERY_LAG_PROFILE = _with(_NARROW) + """,
  lagged AS (SELECT file_name, CAST(CAST(timezone('UTC', landed_at) AS DATE) - obs_date AS INTEGER) AS lag
             FROM readings),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY lag) AS i,
                    count(*) OVER (PARTITION BY file_name) AS n FROM lagged)
SELECT file_name, any_value(n) AS n_lines,
       count(*) FILTER (WHERE lag <= 1) / any_value(n) AS share_within_1d,
       count(*) FILTER (WHERE lag <= 2) / any_value(n) AS share_within_2d,
       count(*) FILTER (WHERE lag <= 7) / any_value(n) AS share_within_7d,
       count(*) FILTER (WHERE lag <= 30) / any_value(n) AS share_within_30d,
       min(lag) FILTER (WHERE i >= 0.5 * n) AS p50_days, min(lag) FILTER (WHERE i >= 0.9 * n) AS p90_days,
       min(lag) FILTER (WHERE i >= 0.99 * n) AS p99_days, max(lag) AS max_days
FROM ranked GROUP BY file_name"""

FIXED_WIDTH_FIELDS = _with(_NARROW) + """
SELECT line_id, file_name, substr(body, 1, 6) AS station_id, substr(body, 8, 5) AS wban,
       substr(body, 15, 8) AS date_text, substr(body, 27, 4) AS temp_text, substr(body, 32, 2) AS count_text
FROM rk WHERE kind NOT IN ('blank', 'header')"""

JOINED_TERMS = _with(_NARROW, _KEPT_US, _JOINED) + f"""
SELECT obs_date, state, station_id, year(obs_date) AS year, month(obs_date) AS month,
       {_MONTH_NAMES}[month(obs_date)] AS month_name, CAST(temp AS DOUBLE) AS temp, n_obs,
       CAST(temp * n_obs AS DOUBLE) AS weighted
FROM joined"""

MEANS_WITHOUT_YEAR = _with(_NARROW, _KEPT_US, _JOINED, _MONTHLY) + """
SELECT state, month, mean_h / 100.0 AS mean_temp FROM monthly"""

STATION_QUALITY_SCORECARD = _with(_NARROW) + rf""",
  lines AS (
    SELECT station_id, body,
           kind IN ('short', 'bad_date', 'bad_number') AS malformed,
           kind = 'data' AND regexp_replace(substr(body, 25, 6), {_TRIM}) = '9999.9' AS missing,
           kind = 'data' AND CAST(timezone('UTC', landed_at) AS DATE) - obs_date > 2 AS late,
           row_number() OVER (PARTITION BY station_id, body ORDER BY line_id) > 1 AS repeated
    FROM rk WHERE kind NOT IN ('blank', 'header')),
  full_days AS (
    SELECT station_id, count(*) AS n_corrected_days FROM (
      SELECT station_id, wban, obs_date FROM (
        SELECT r.station_id, r.wban, r.obs_date, CAST(regexp_replace(substr(k.body, 25, 6), {_TRIM}) AS DECIMAL(10,2)) AS t
        FROM rk k JOIN readings r USING (line_id)
        WHERE regexp_replace(substr(k.body, 25, 6), {_TRIM}) <> '9999.9'
          AND regexp_full_match(regexp_replace(substr(k.body, 25, 6), {_TRIM}), {_NUMBER}))
      GROUP BY ALL HAVING count(DISTINCT t) >= 2)
    GROUP BY station_id)
SELECT station_id, count(*) AS n_lines, count(*) FILTER (WHERE malformed) AS n_malformed,
       count(*) FILTER (WHERE missing) AS n_missing, count(*) FILTER (WHERE repeated) AS n_repeated,
       count(*) FILTER (WHERE late) AS n_late, coalesce(any_value(d.n_corrected_days), 0) AS n_corrected_days,
       1 - count(*) FILTER (WHERE malformed OR missing OR repeated) / count(*) AS clean_share
FROM lines LEFT JOIN full_days d USING (station_id) GROUP BY station_id"""


def all_restated() -> dict[str, str]:
    """Query name to SQL for every restated query."""
    return {
        "state_gap_ranking": STATE_GAP_RANKING,
        "run_all_stages": STATE_GAP_RANKING,
        "state_gap_ranking_full_temperature": STATE_GAP_RANKING_FULL_TEMPERATURE,
        "region_gap_ranking_for_country": REGION_GAP_RANKING_FOR_COUNTRY,
        "monthly_weighted_means": MONTHLY_WEIGHTED_MEANS,
        "means_text_round_trip": MONTHLY_WEIGHTED_MEANS,
        "pooled_monthly_means": POOLED_MONTHLY_MEANS,
        "state_annual_means": STATE_ANNUAL_MEANS,
        "state_daily_means": STATE_DAILY_MEANS,
        "state_temperature_range": STATE_TEMPERATURE_RANGE,
        "station_monthly_means": STATION_MONTHLY_MEANS,
        "state_year_reading_volume": STATE_YEAR_READING_VOLUME,
        "frost_and_heat_days": FROST_AND_HEAT_DAYS,
        "parse_station_list": PARSE_STATION_LIST,
        "us_stations_with_state": US_STATIONS_WITH_STATE,
        "malformed_station_lines": MALFORMED_STATION_LINES,
        "parse_reading_lines": PARSE_READING_LINES,
        "parse_reading_lines_full": PARSE_READING_LINES_FULL,
        "malformed_reading_lines": MALFORMED_READING_LINES,
        "orphan_reading_stations": ORPHAN_READING_STATIONS,
        "stations_without_readings": STATIONS_WITHOUT_READINGS,
        "duplicate_station_ids": DUPLICATE_STATION_IDS,
        "stations_per_region": STATIONS_PER_REGION,
        "station_year_coverage": STATION_YEAR_COVERAGE,
        "misfiled_readings": MISFILED_READINGS,
        "late_arrivals": LATE_ARRIVALS,
        "conflicting_redeliveries": CONFLICTING_REDELIVERIES,
        "latest_reading_per_station_day": LATEST_READING_PER_STATION_DAY,
        "join_fanout_by_station": JOIN_FANOUT_BY_STATION,
        "station_join_stage": STATION_JOIN_STAGE,
        "parse_saved_join": PARSE_SAVED_JOIN,
        "monthly_mean_stage": MONTHLY_MEAN_STAGE,
        "resume_from_saved_join": RESUME_FROM_SAVED_JOIN,
        "combined_years_ranking": COMBINED_YEARS_RANKING,
        "restart_after_stop": STATE_GAP_RANKING,
        "streaming_state_gap_ranking": STATE_GAP_RANKING,
        "streaming_monthly_means": MONTHLY_WEIGHTED_MEANS,
        "streaming_restart_from_checkpoint": MONTHLY_WEIGHTED_MEANS,
        "incremental_monthly_means_merge": MONTHLY_WEIGHTED_MEANS,
        "streaming_station_join": STATION_JOIN_STAGE,
        "exactly_once_file_ingest": PARSE_READING_LINES_FULL,
        "state_extremes": STATE_EXTREMES,
        "state_lowest_month": STATE_LOWEST_MONTH,
        "state_highest_month": STATE_HIGHEST_MONTH,
        "state_gap_ranking_pooled": STATE_GAP_RANKING_POOLED,
        "state_year_gap_ranking": STATE_YEAR_GAP_RANKING,
        "warmest_months_top3": WARMEST_MONTHS_TOP3,
        "state_rank_per_month": STATE_RANK_PER_MONTH,
        "monthly_anomalies": MONTHLY_ANOMALIES,
        "year_over_year_change": YEAR_OVER_YEAR_CHANGE,
        "state_month_profile": STATE_MONTH_PROFILE,
        "station_climate_normals": STATION_CLIMATE_NORMALS,
        "station_rolling_7day_mean": STATION_ROLLING_7DAY_MEAN,
        "station_gap_ranking": STATION_GAP_RANKING,
        "deduplicated_state_gap_ranking": DEDUPLICATED_STATE_GAP_RANKING,
        "on_time_daily_state_means": ON_TIME_DAILY_STATE_MEANS,
        "temperature_layout_disagreement": TEMPERATURE_LAYOUT_DISAGREEMENT,
        "missing_temperature_by_station": MISSING_TEMPERATURE_BY_STATION,
        "reading_file_profile": READING_FILE_PROFILE,
        "approx_temperature_quantiles": APPROX_TEMPERATURE_QUANTILES,
        "state_extremes_stage": STATE_EXTREMES_STAGE,
        "gap_sort_stage": GAP_SORT_STAGE,
        "ranking_change_between_periods": RANKING_CHANGE_BETWEEN_PERIODS,
        "delivery_lag_profile": DELIVERY_LAG_PROFILE,
        "station_quality_scorecard": STATION_QUALITY_SCORECARD,
        "scan_fixed_width": FIXED_WIDTH_FIELDS,
        "project_calendar": JOINED_TERMS,
        "project_weighted_term": JOINED_TERMS,
        "project_drop_year": MEANS_WITHOUT_YEAR,
    }
