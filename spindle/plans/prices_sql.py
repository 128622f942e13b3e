"""DuckDB SQL stating what the price-record queries return.

Used by the test suite to check the Spark jobs.  Window split order uses the
first 32 bits of md5('42:<market>:<target_week>') over 2^32, as the Spark code.
"""

_WS = r"[\t\n\x0B\f\r ]"

CURRENT_CTE = f"""
WITH dated AS (
  SELECT *, CASE WHEN regexp_matches(w, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
                 THEN TRY_CAST(printf('%04d-%02d-%02d',
                        CAST(split_part(w, '/', 3) AS INTEGER), CAST(split_part(w, '/', 2) AS INTEGER),
                        CAST(split_part(w, '/', 1) AS INTEGER)) AS DATE) END AS week_date
  FROM (SELECT *, regexp_replace(week, '^{_WS}+|{_WS}+$', '', 'g') AS w FROM price_weeks)),
current AS (
  SELECT market, week_date, row_id, exchange_rate_to_eur, unleaded_95, automotive_diesel,
         heating_gas_oil, fuel_oil_low_sulphur, published_at
  FROM dated WHERE week_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, week_date ORDER BY published_at DESC, row_id DESC) = 1),
series AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY market ORDER BY week_date) AS INTEGER) AS position
  FROM current
  WHERE exchange_rate_to_eur IS NOT NULL AND unleaded_95 IS NOT NULL
    AND automotive_diesel IS NOT NULL AND heating_gas_oil IS NOT NULL),
scaled AS (
  SELECT market, week_date, position,
    {", ".join(
        f"CASE WHEN max({c}) OVER m = min({c}) OVER m THEN 0.0 "
        f"ELSE ({c} - min({c}) OVER m) / (max({c}) OVER m - min({c}) OVER m) END AS {c}"
        for c in ["exchange_rate_to_eur", "unleaded_95", "automotive_diesel", "heating_gas_oil"])}
  FROM series WINDOW m AS (PARTITION BY market)),
arrays AS (
  SELECT market, week_date, position, [exchange_rate_to_eur] AS features,
         [unleaded_95, automotive_diesel, heating_gas_oil] AS targets FROM scaled),
windows AS (
  SELECT market, week_date AS target_week, x, targets AS y FROM (
    SELECT *, list(features) OVER (PARTITION BY market ORDER BY position
                                   ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x FROM arrays)
  WHERE len(x) = 30),
ranked AS (
  SELECT market, target_week,
         row_number() OVER (PARTITION BY market ORDER BY u, target_week) AS r,
         count(*) OVER (PARTITION BY market) AS n
  FROM (SELECT *, ('0x' || substr(md5('42:' || market || ':' || CAST(target_week AS VARCHAR)), 1, 8))::BIGINT
                   / 4294967296 AS u FROM windows)),
cuts AS (
  SELECT *, ceil(CAST(n AS DECIMAL(20, 0)) * 0.2) AS n_test FROM ranked)
"""

PRICE_HISTORY_UPSERT_SQL = CURRENT_CTE + "SELECT * FROM current"

PARSE_WEEK_DATES_SQL = CURRENT_CTE + "SELECT DISTINCT row_id, week, week_date FROM dated"

PRICE_REVISION_AUDIT_SQL = CURRENT_CTE + """
SELECT market, count(*) AS records, count(*) - count(DISTINCT row_id) AS double_loads,
       count(DISTINCT week_date) AS weeks,
       (SELECT count(*) FROM (SELECT 1 FROM dated d2 WHERE d2.market = d.market AND d2.week_date IS NOT NULL
                              GROUP BY week_date HAVING count(DISTINCT row_id) > 1)) AS revised_weeks
FROM dated d GROUP BY market"""

ORDER_SERIES_SQL = CURRENT_CTE + "SELECT market, week_date, position FROM series"

PRICE_WEEK_GAPS_SQL = CURRENT_CTE + """,
grid AS (
  SELECT s.market, g.d, s2.week_date IS NOT NULL AS present
  FROM (SELECT market, min(week_date) AS f, max(week_date) AS l FROM series GROUP BY market) s,
       LATERAL (SELECT unnest(generate_series(s.f, s.l, INTERVAL 7 DAY))::DATE AS d) g
  LEFT JOIN series s2 ON s2.market = s.market AND s2.week_date = g.d),
runs AS (
  SELECT market, count(*) AS run FROM (
    SELECT *, sum(CASE WHEN present THEN 1 ELSE 0 END) OVER (PARTITION BY market ORDER BY d) AS grp FROM grid)
  WHERE NOT present GROUP BY market, grp)
SELECT s.market, min(week_date) AS first_week, max(week_date) AS last_week,
       CAST(count(*) AS INTEGER) AS weeks_present,
       CAST((SELECT count(*) FROM grid g WHERE g.market = s.market AND NOT present) AS INTEGER) AS weeks_missing,
       CAST(coalesce((SELECT max(run) FROM runs r WHERE r.market = s.market), 0) AS INTEGER) AS longest_gap
FROM series s GROUP BY s.market"""

MINMAX_SCALE_SQL = CURRENT_CTE + """
SELECT market, week_date, exchange_rate_to_eur, unleaded_95, automotive_diesel, heating_gas_oil FROM scaled"""

MINMAX_INVERSE_SQL = CURRENT_CTE + """
SELECT market, week_date, exchange_rate_to_eur, unleaded_95, automotive_diesel, heating_gas_oil FROM series"""

SELECT_FEATURES_TARGETS_SQL = CURRENT_CTE + "SELECT market, week_date, features, targets FROM arrays"

SLIDING_SEQUENCES_SQL = CURRENT_CTE + "SELECT market, target_week, x, y FROM windows"

FUTURE_WINDOWS_SQL = CURRENT_CTE + """,
tails AS (
  SELECT market, list(features ORDER BY position) AS tail FROM (
    SELECT *, count(*) OVER (PARTITION BY market) AS n FROM arrays)
  WHERE n >= 30 AND position > n - 30 GROUP BY market)
SELECT market, CAST(step AS INTEGER) AS step,
       list_transform(generate_series(1, 30), lambda j: tail[least(j + step - 1, 30)]) AS x
FROM tails, generate_series(1, 365) s(step)"""

HOLDOUT_SPLIT_SQL = CURRENT_CTE + """
SELECT market, target_week, CASE WHEN r <= n_test THEN 'test' ELSE 'train' END AS split FROM cuts"""

TAIL_VALIDATION_SPLIT_SQL = CURRENT_CTE + """
SELECT market, target_week,
       CASE WHEN r <= n_test THEN 'test'
            WHEN r - n_test <= floor(CAST(n - n_test AS DECIMAL(20, 0)) * 0.8) THEN 'fit'
            ELSE 'validation' END AS split
FROM cuts"""
