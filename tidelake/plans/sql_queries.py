"""Analytic queries written in Spark SQL over the attached lake tables.

Each statement reads the typed trade table that the ingest writes, attached to
the catalog as ``{trades}``, and the sheet-loaded symbol table as ``{tiers}``
where it joins one. They state in SQL what the DataFrame queries in
``plans.bars``, ``plans.sequences`` and ``plans.sheets`` compute, so the SQL
surface and the DataFrame surface can be checked against each other.
"""

from __future__ import annotations

# Trades as the analytics read them: one row per distinct record with a symbol
# and a time, price and volume rounded to DECIMAL(18,8), and a positive price.
CLEAN_TRADES = """
SELECT s, t, p, v FROM (
  SELECT s, t, try_cast(p AS DECIMAL(18,8)) AS p, try_cast(v AS DECIMAL(18,8)) AS v FROM {trades}
) WHERE s IS NOT NULL AND t IS NOT NULL AND p > 0
"""

SQL_DAILY_BARS = """
WITH trades AS ({clean})
SELECT s, t - t % 86400000 AS day_ms, COUNT(*) AS n_trades,
       CAST(min_by(p, named_struct('t', t, 'p', p)) AS DOUBLE) AS open_p,
       CAST(MAX(p) AS DOUBLE) AS high_p, CAST(MIN(p) AS DOUBLE) AS low_p,
       CAST(max_by(p, named_struct('t', t, 'p', p)) AS DOUBLE) AS close_p,
       CAST(SUM(v) AS DOUBLE) AS volume, CAST(ROUND(SUM(p * v), 8) AS DOUBLE) AS notional
FROM trades GROUP BY s, t - t % 86400000
"""

SQL_ROLLUP = """
WITH trades AS ({clean})
SELECT s, day_ms, CAST(grouping_id() AS INT) AS level, COUNT(*) AS n_trades,
       COUNT(DISTINCT p) AS n_prices
FROM (SELECT s, t - t % 86400000 AS day_ms, p FROM trades)
GROUP BY ROLLUP (s, day_ms)
"""

SQL_JOIN = """
WITH trades AS ({clean})
SELECT t.s, t.t, t.p, t.v, d.tier, d.desk FROM trades t JOIN {tiers} d ON t.s = d.s
"""

SQL_UNLISTED = """
WITH trades AS ({clean})
SELECT t.s, COUNT(*) AS n_trades, MIN(t.t) AS first_t, MAX(t.t) AS last_t
FROM trades t LEFT ANTI JOIN {tiers} d ON t.s = d.s
GROUP BY t.s
"""

SQL_WINDOW = """
WITH trades AS ({clean})
SELECT s, t, p, v,
       row_number() OVER w AS trade_no,
       CAST(p - lag(p) OVER w AS DECIMAL(19,8)) AS price_change,
       CAST(COALESCE(SUM(v) OVER (PARTITION BY s ORDER BY t, p, v
                                  ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0) AS DECIMAL(28,8))
         AS moving_volume
FROM trades
WINDOW w AS (PARTITION BY s ORDER BY t, p, v)
"""

# The k rows are chosen before they are numbered, so the numbering window holds no more than k.
SQL_TOP_K = """
WITH trades AS ({clean}),
     largest AS (SELECT s, t, p, v, p * v AS exact FROM trades
                 WHERE v IS NOT NULL AND t >= {from_ms} AND t < {to_ms}
                 ORDER BY exact DESC, t, s, v DESC LIMIT {k})
SELECT CAST(row_number() OVER (ORDER BY exact DESC, t, s, v DESC) AS INT) AS rank,
       s, t, p, v, CAST(ROUND(exact, 8) AS DECIMAL(38,8)) AS notional
FROM largest
"""

SQL_SET_OPS = """
WITH a AS (SELECT s, tier, desk, lot_size, notes FROM {sheet_a}),
     b AS (SELECT s, tier, desk, lot_size, notes FROM {sheet_b})
SELECT 'kept' AS status, * FROM (SELECT * FROM a INTERSECT ALL SELECT * FROM b)
UNION ALL SELECT 'added' AS status, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
UNION ALL SELECT 'removed' AS status, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
"""

# Spark keeps 6 decimals of so wide a product, so 100 p * v holds 8 decimals of p * v.
SQL_SCALARS = """
SELECT s,
       substring_index(s, ':', 1) AS exchange,
       CASE WHEN instr(s, ':') > 0 THEN substring(s, instr(s, ':') + 1) END AS pair,
       CASE WHEN t BETWEEN -62135596800000 AND 253402300799999 THEN timestamp_millis(t) END AS ts,
       CASE WHEN t BETWEEN -62135596800000 AND 253402300799999
            THEN timestamp_millis(t - pmod(t, 60000)) END AS minute,
       CAST(try_cast(try_multiply(try_cast(p AS DECIMAL(36,16)) * 100, v) AS DECIMAL(35,6)) * 0.01
            AS DECIMAL(38,8)) AS notional
FROM {trades} WHERE s IS NOT NULL AND t IS NOT NULL
"""
