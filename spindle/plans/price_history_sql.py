"""DuckDB SQL stating what the jobs on the price history return."""

from spindle.plans.prices_sql import CURRENT_CTE

_FUELS = ["unleaded_95", "automotive_diesel", "heating_gas_oil", "fuel_oil_low_sulphur"]
_PRICES = ", ".join(["exchange_rate_to_eur", *_FUELS])

_REPAIRED = f"""{CURRENT_CTE.rstrip().rstrip(",")},
possible AS (
  SELECT market, week_date, exchange_rate_to_eur,
    {", ".join(f"CASE WHEN {c} > 0 AND {c} < 'inf'::DOUBLE THEN {c} END AS {c}" for c in _FUELS)},
    {" + ".join(f"CAST({c} IS NOT NULL AND NOT ({c} > 0 AND {c} < 'inf'::DOUBLE) AS INTEGER)" for c in _FUELS)} AS removed
  FROM current),
medians AS (SELECT market AS m, {", ".join(f"median({c}) / 100 AS low_{c}" for c in _FUELS)} FROM possible GROUP BY market),
repaired AS (
  SELECT market, week_date, exchange_rate_to_eur,
    {", ".join(f"CASE WHEN {c} < low_{c} THEN {c} * 1000 ELSE {c} END AS {c}" for c in _FUELS)},
    removed, {" + ".join(f"coalesce(CAST({c} < low_{c} AS INTEGER), 0)" for c in _FUELS)} AS rescaled
  FROM possible JOIN medians ON market = m),
fuels AS (
  {" UNION ALL ".join(f"SELECT market, week_date, '{c}' AS fuel, {c} AS price FROM repaired WHERE {c} IS NOT NULL" for c in _FUELS)})"""

PRICE_HISTORY_VERSIONS_SQL = f"""{CURRENT_CTE.rstrip().rstrip(",")}
SELECT row_id, market, week_date, CAST(row_number() OVER w AS INTEGER) AS version, {_PRICES},
       published_at AS valid_from, lead(published_at) OVER w AS valid_to
FROM (SELECT DISTINCT * FROM dated WHERE week_date IS NOT NULL)
WINDOW w AS (PARTITION BY market, week_date ORDER BY published_at, row_id)"""

REPAIR_PRICE_ERRORS_SQL = f"{_REPAIRED} SELECT market, week_date, {_PRICES}, CAST(removed AS INTEGER) AS removed, CAST(rescaled AS INTEGER) AS rescaled FROM repaired"

WEEKLY_MARKET_COMPARISON_SQL = f"""{_REPAIRED}
SELECT week_date, fuel, count(*) AS markets, avg(price) AS mean_price, min(price) AS lowest_price,
       first(market ORDER BY price, market) AS lowest_market, max(price) AS highest_price,
       first(market ORDER BY price DESC, market) AS highest_market
FROM fuels GROUP BY week_date, fuel"""

_LINE = """(SELECT CASE WHEN a.week_date = b.week_date THEN a.{c}
       ELSE a.{c} + (b.{c} - a.{c}) * (w.week_date - a.week_date) / (b.week_date - a.week_date) END
  FROM (SELECT * FROM mondays m WHERE m.market = w.market AND m.week_date <= w.week_date AND m.{c} IS NOT NULL
        ORDER BY week_date DESC LIMIT 1) a,
       (SELECT * FROM mondays m WHERE m.market = w.market AND m.week_date >= w.week_date AND m.{c} IS NOT NULL
        ORDER BY week_date LIMIT 1) b) AS {c}"""

COMPLETE_PRICE_SERIES_SQL = f"""{_REPAIRED},
mondays AS (
  SELECT * REPLACE (CAST(date_trunc('week', week_date) AS DATE) AS week_date) FROM repaired
  QUALIFY row_number() OVER (PARTITION BY market, date_trunc('week', week_date) ORDER BY repaired.week_date DESC) = 1),
weeks AS (
  SELECT market, CAST(unnest(generate_series(min(week_date), max(week_date), INTERVAL 7 DAY)) AS DATE) AS week_date
  FROM mondays GROUP BY market),
lines AS (SELECT market, week_date, {", ".join(_LINE.format(c=c) for c in _FUELS)} FROM weeks w)
SELECT l.market, l.week_date, m.market IS NOT NULL AS present,
       last_value(m.exchange_rate_to_eur IGNORE NULLS) OVER (PARTITION BY l.market ORDER BY l.week_date) AS exchange_rate_to_eur,
       {", ".join(f"l.{c}" for c in _FUELS)},
       CAST({" + ".join(f"CAST(l.{c} IS NOT NULL AND m.{c} IS NULL AS INTEGER)" for c in _FUELS)} AS INTEGER) AS filled
FROM lines l LEFT JOIN mondays m ON m.market = l.market AND m.week_date = l.week_date"""

EURO_SWITCH_EFFECT_SQL = f"""{_REPAIRED},
others AS (SELECT market, max(week_date) FILTER (exchange_rate_to_eur <> 1) AS other FROM repaired GROUP BY market),
switches AS (
  SELECT market, min(week_date) AS switch_week FROM repaired JOIN others USING (market) WHERE week_date > other GROUP BY market),
usual AS (
  SELECT week_date, fuel, avg(price) AS usual FROM fuels JOIN others USING (market) WHERE other IS NULL GROUP BY ALL),
relative AS (
  SELECT market, fuel, price / usual AS r, week_date - switch_week AS since
  FROM fuels JOIN switches USING (market) JOIN usual USING (week_date, fuel)),
means AS (
  SELECT market, fuel, count(*) FILTER (since BETWEEN -182 AND -1) AS before_weeks, count(*) FILTER (since BETWEEN 0 AND 181) AS after_weeks,
         avg(r) FILTER (since BETWEEN -182 AND -1) AS before, avg(r) FILTER (since BETWEEN 0 AND 181) AS after
  FROM relative GROUP BY ALL)
SELECT market, fuel, switch_week, coalesce(before_weeks, 0) AS before_weeks, coalesce(after_weeks, 0) AS after_weeks,
       before, after, after / before - 1 AS change
FROM switches CROSS JOIN (SELECT unnest({_FUELS}) AS fuel) LEFT JOIN means USING (market, fuel)"""
