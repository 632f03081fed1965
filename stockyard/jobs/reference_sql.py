"""Reference SQL (DuckDB dialect) stating what the jobs return, over the raw tables as views.

Each constant is one self-contained query named for what it computes; the
tests run it in DuckDB over views named after the raw tables and compare it
with the Spark job.  Rounded means and ratios are computed in exact integer
arithmetic, because DuckDB divides decimals in floating point and a half at
the rounding digit would otherwise fall either way.
"""

from __future__ import annotations

RAW_TEXT = (
    "stock_symbol, company_name, no_of_transactions, max_price, min_price, opening_price, closing_price, "
    "amount, previous_closing, difference_rs, percent_change, volume, ltv, as_of_date, as_of_date_string, trade_date"
)
TIE_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in [
        "company_name",
        "no_of_transactions",
        "max_price",
        "min_price",
        "opening_price",
        "closing_price",
        "amount",
        "previous_closing",
        "difference_rs",
        "percent_change",
        "volume",
        "ltv",
        "as_of_date_string",
        "trade_date",
    ]
)
NULL_PART = "'_dbt_utils_surrogate_key_null_'"
TYPED = f"""md5(concat_ws('-', coalesce(stock_symbol, {NULL_PART}), coalesce(as_of_date, {NULL_PART}))) AS stock_date_key,
  stock_symbol, company_name,
  CAST(nullif(no_of_transactions, '') AS BIGINT) AS no_of_transactions,
  CAST(nullif(max_price, '') AS DECIMAL(18,4)) AS max_price,
  CAST(nullif(min_price, '') AS DECIMAL(18,4)) AS min_price,
  CAST(nullif(opening_price, '') AS DECIMAL(18,4)) AS opening_price,
  CAST(nullif(closing_price, '') AS DECIMAL(18,4)) AS closing_price,
  CAST(nullif(amount, '') AS DECIMAL(22,4)) AS amount,
  CAST(nullif(previous_closing, '') AS DECIMAL(18,4)) AS previous_closing,
  CAST(nullif(difference_rs, '') AS DECIMAL(18,4)) AS difference_rs,
  CAST(nullif(percent_change, '') AS DECIMAL(18,4)) AS percent_change,
  CAST(nullif(volume, '') AS BIGINT) AS volume,
  CAST(nullif(ltv, '') AS DECIMAL(18,4)) AS ltv,
  CAST(nullif(as_of_date, '') AS TIMESTAMP) AS as_of_date,
  as_of_date_string,
  CAST(nullif(trade_date, '') AS DATE) AS trade_date"""

TYPED_COLUMNS = (
    "stock_date_key, stock_symbol, company_name, no_of_transactions, max_price, min_price, opening_price, "
    "closing_price, amount, previous_closing, difference_rs, percent_change, volume, ltv, as_of_date, "
    "as_of_date_string, trade_date"
)

# Typed live quotes: the latest quote date, one row per (symbol, snapshot) text pair.
LIVE = f"""stg AS (
  SELECT {RAW_TEXT} FROM quote_feed
  WHERE CAST(CAST(as_of_date AS TIMESTAMP) AS DATE) =
        (SELECT max(CAST(CAST(as_of_date AS TIMESTAMP) AS DATE)) FROM quote_feed)),
dd AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock_symbol, as_of_date ORDER BY {TIE_ORDER}) AS rn
                 FROM stg) WHERE rn = 1),
live AS (SELECT {TYPED} FROM dd)"""

# Typed quotes over every quote date.
HISTORY = f"""hdd AS (
  SELECT * FROM (SELECT {RAW_TEXT}, row_number() OVER (PARTITION BY stock_symbol, as_of_date ORDER BY {TIE_ORDER}) AS rn
                 FROM quote_feed) WHERE rn = 1),
hist AS (SELECT {TYPED} FROM hdd)"""

# Daily closing snapshots (all), and S: those with a symbol and a date.
SNAPSHOTS = f"""{HISTORY},
snap_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_symbol, trade_date
                                 ORDER BY as_of_date DESC NULLS LAST, stock_date_key ASC NULLS LAST) AS rn
    FROM hist) WHERE rn = 1),
s AS (SELECT * FROM snap_all WHERE stock_symbol IS NOT NULL AND trade_date IS NOT NULL)"""

SNAPSHOT_COLUMNS = (
    "stock_symbol, trade_date, company_name, as_of_date, opening_price, max_price, min_price, closing_price, "
    "previous_closing, difference_rs, percent_change, volume, amount"
)

# Holdings staged, then positions per (date, symbol, broker, period) from each side's last scrape.
STAGED_HOLDINGS = """stg_h AS (
  SELECT broker AS broker_id, symbol, type AS transaction_type,
         CAST(round(abs(quantity)) AS BIGINT) AS quantity,
         CAST(scraped_at AS TIMESTAMP) AS scraped_at,
         CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS scraped_date,
         period_range
  FROM broker_holdings)"""


def positions(latest_only: bool) -> str:
    where = "WHERE scraped_date = (SELECT max(scraped_date) FROM stg_h)" if latest_only else ""
    return f"""{STAGED_HOLDINGS},
last_h AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY scraped_date, symbol, broker_id, transaction_type, period_range
                                 ORDER BY scraped_at DESC NULLS LAST, quantity ASC NULLS LAST) AS rn
    FROM stg_h {where}) WHERE rn = 1),
pos AS (
  SELECT scraped_date, symbol, broker_id, period_range,
         CAST(sum(CASE WHEN lower(trim(transaction_type)) = 'buy' THEN coalesce(quantity, 0) ELSE 0 END) AS BIGINT) AS buy_qty,
         CAST(sum(CASE WHEN lower(trim(transaction_type)) = 'sell' THEN coalesce(quantity, 0) ELSE 0 END) AS BIGINT) AS sell_qty,
         CAST(sum(CASE WHEN lower(trim(transaction_type)) = 'buy' THEN coalesce(quantity, 0) ELSE 0 END)
            - sum(CASE WHEN lower(trim(transaction_type)) = 'sell' THEN coalesce(quantity, 0) ELSE 0 END) AS BIGINT) AS net_qty
  FROM last_h GROUP BY scraped_date, symbol, broker_id, period_range)"""


def rdiv(num: str, den: str) -> str:
    """Integer quotient rounded half away from zero; NULL for a zero or NULL divisor."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"((abs({num}) * 2 + abs({den})) // (2 * abs({den}))) END)"
    )


def scaled(r: str, scale: int, out: str) -> str:
    """Integer ``r`` in units of 10^-scale as a decimal of type ``out``."""
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return f"CAST(CAST({r} AS DECIMAL(30,0)) * {unit} AS {out})"


def units(x: str, scale: int) -> str:
    return f"CAST(({x}) * {10 ** scale} AS HUGEINT)"


def exact_mean(x: str, in_scale: int, out_scale: int, out: str) -> str:
    """Mean of non-null ``x`` (``in_scale`` decimals) rounded half away to ``out_scale`` places."""
    s = f"sum({units(x, in_scale)})"
    n = f"CAST(count({x}) AS HUGEINT)"
    num = f"({s} * {10 ** max(0, out_scale - in_scale)})"
    den = f"({n} * {10 ** max(0, in_scale - out_scale)})"
    return scaled(rdiv(num, den), out_scale, out)


def ratio_pct(num4: str, den4: str, out_scale: int, out: str) -> str:
    """100 x num / den of two 4-decimal values, rounded to ``out_scale`` places."""
    num = f"({units(num4, 4)} * {100 * 10 ** out_scale})"
    den = units(den4, 4)
    return scaled(rdiv(num, den), out_scale, out)


def _day_board(metric: str, cols: str) -> str:
    return f"""WITH {LIVE},
latest AS (SELECT * FROM live WHERE trade_date = (SELECT max(trade_date) FROM live) AND {metric} IS NOT NULL)
SELECT {cols}, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY {metric} DESC, stock_symbol ASC NULLS LAST, company_name ASC NULLS LAST,
                                        as_of_date ASC NULLS LAST) AS rank
  FROM latest) WHERE rank <= 10"""


TOP_TURNOVER_SQL = _day_board(
    "amount",
    "stock_symbol, company_name, trade_date, amount, closing_price, percent_change, difference_rs AS change_rs",
)

TOP_VOLUME_SQL = _day_board(
    "volume",
    "stock_symbol, company_name, trade_date, volume, closing_price, percent_change, difference_rs AS change_rs",
)

MOST_VOLATILE_SQL = f"""WITH {LIVE},
latest AS (
  SELECT *, max_price - min_price AS true_range,
         {ratio_pct("max_price - min_price", "previous_closing", 12, "DECIMAL(38,12)")} AS v
  FROM live WHERE trade_date = (SELECT max(trade_date) FROM live) AND max_price IS NOT NULL AND min_price IS NOT NULL)
SELECT stock_symbol, company_name, trade_date, max_price, min_price, CAST(true_range AS DECIMAL(19,4)) AS true_range,
       {ratio_pct("true_range", "previous_closing", 4, "DECIMAL(38,4)")} AS volatility_pct,
       percent_change, volume, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY v DESC NULLS LAST, stock_symbol ASC NULLS LAST, company_name ASC NULLS LAST,
                                            as_of_date ASC NULLS LAST) AS rank FROM latest)
WHERE rank <= 10"""

TOP_MOVERS_SQL = f"""WITH {LIVE},
latest AS (SELECT * FROM live WHERE trade_date = (SELECT max(trade_date) FROM live) AND percent_change IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY percent_change DESC, stock_symbol ASC NULLS LAST, company_name ASC NULLS LAST,
                                        as_of_date ASC NULLS LAST) AS up,
            row_number() OVER (ORDER BY percent_change ASC, stock_symbol ASC NULLS LAST, company_name ASC NULLS LAST,
                                        as_of_date ASC NULLS LAST) AS down
  FROM latest)
SELECT stock_symbol, company_name, trade_date, previous_closing, closing_price, percent_change,
       difference_rs AS change_rs, volume, CAST(up AS INTEGER) AS rank, 'gainer' AS side FROM ranked WHERE up <= 10
UNION ALL
SELECT stock_symbol, company_name, trade_date, previous_closing, closing_price, percent_change,
       difference_rs AS change_rs, volume, CAST(down AS INTEGER) AS rank, 'loser' AS side FROM ranked WHERE down <= 10"""

DAILY_MARKET_SUMMARY_SQL = f"""WITH {LIVE}
SELECT trade_date,
       count(DISTINCT stock_symbol) AS total_stocks,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(32,4)) AS total_amount,
       {exact_mean("percent_change", 4, 6, "DECIMAL(24,6)")} AS avg_return,
       count(*) FILTER (WHERE percent_change > 0) AS gainers,
       count(*) FILTER (WHERE percent_change < 0) AS losers
FROM live GROUP BY trade_date"""

DIM_COMPANY_SQL = f"""WITH {LIVE}
SELECT DISTINCT stock_symbol, company_name FROM live WHERE stock_symbol IS NOT NULL"""

DIM_MARKET_SQL = f"""WITH {LIVE}
SELECT md5(coalesce(market_session_label, 'UNKNOWN')) AS market_key, market_session_label
FROM (SELECT DISTINCT as_of_date_string AS market_session_label FROM live)"""

STAGE_COMPANIES_SQL = """SELECT CAST(company_id AS BIGINT) AS company_id, company_name, stock_symbol,
       CAST(sector_id AS INTEGER) AS sector_id, sector_name FROM company_feed"""

REPEATED_COMPANY_SYMBOLS_SQL = """SELECT 'stock_symbol' AS column_name, stock_symbol AS value, count(*) AS occurrences
FROM company_feed WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol HAVING count(*) > 1
UNION ALL
SELECT 'company_name', company_name, count(*) FROM company_feed
WHERE company_name IS NOT NULL GROUP BY company_name HAVING count(*) > 1"""

# Clean companies without the run stamp: dense ids in source id order.
COMPANIES = """co AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY company_name DESC NULLS FIRST,
                                  stock_symbol ASC NULLS LAST, sector_id ASC NULLS LAST, sector_name ASC NULLS LAST) AS rn
    FROM company_feed) WHERE rn = 1),
clean_co AS (
  SELECT CAST(row_number() OVER (ORDER BY company_id ASC NULLS LAST) AS BIGINT) AS company_id,
         company_name, stock_symbol, CAST(sector_id AS INTEGER) AS sector_id, sector_name FROM co)"""

SYMBOL_NAME_CONFLICTS_SQL = f"""WITH {HISTORY}
SELECT stock_symbol, count(DISTINCT company_name) AS name_count,
       list_sort(list(DISTINCT company_name)) AS names,
       min(trade_date) AS first_seen, max(trade_date) AS last_seen
FROM hist WHERE stock_symbol IS NOT NULL AND company_name IS NOT NULL
GROUP BY stock_symbol HAVING count(DISTINCT company_name) > 1"""

DAILY_CLOSING_SNAPSHOTS_SQL = f"""WITH {SNAPSHOTS}
SELECT {SNAPSHOT_COLUMNS} FROM snap_all"""

WEEKLY_OHLCV_SQL = f"""WITH {SNAPSHOTS}
SELECT stock_symbol, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
       arg_min_null(opening_price, trade_date) AS open_price, max(max_price) AS high_price, min(min_price) AS low_price,
       arg_max_null(closing_price, trade_date) AS close_price,
       CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume, count(*) AS trading_days
FROM s GROUP BY stock_symbol, date_trunc('week', trade_date)"""

SECTOR_DAILY_SUMMARY_SQL = f"""WITH {SNAPSHOTS}, {COMPANIES},
sectors AS (
  SELECT stock_symbol, sector_id, sector_name FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY company_id) AS rn
    FROM clean_co WHERE stock_symbol IS NOT NULL) WHERE rn = 1),
j AS (SELECT s.*, sectors.sector_id, sectors.sector_name FROM s LEFT JOIN sectors USING (stock_symbol))
SELECT trade_date, sector_id, sector_name, count(DISTINCT stock_symbol) AS stocks,
       count(*) FILTER (WHERE percent_change > 0) AS advancers,
       count(*) FILTER (WHERE percent_change < 0) AS decliners,
       CAST(sum(coalesce(volume, 0)) AS BIGINT) AS total_volume,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(32,4)) AS total_amount,
       {exact_mean("percent_change", 4, 6, "DECIMAL(24,6)")} AS avg_pct_change
FROM j GROUP BY trade_date, sector_id, sector_name"""

PRICE_BAND_DISTRIBUTION_SQL = f"""WITH {SNAPSHOTS},
bands(band_name, lo, hi) AS (VALUES ('Penny Stock', 0.00, 10.00), ('Low Tier', 10.01, 50.00),
  ('Mid Tier', 50.01, 200.00), ('High Tier', 200.01, 1000.00), ('Ultra High Tier', 1000.01, 9999999.99)),
latest AS (SELECT * FROM s WHERE trade_date = (SELECT max(trade_date) FROM s) AND closing_price IS NOT NULL)
SELECT b.band_name, count(*) AS stocks, CAST(sum(coalesce(l.amount, 0)) AS DECIMAL(32,4)) AS total_amount
FROM latest l LEFT JOIN bands b ON l.closing_price BETWEEN b.lo AND b.hi
GROUP BY b.band_name"""

MARKET_BREADTH_LINE_SQL = f"""WITH {SNAPSHOTS},
d AS (SELECT trade_date, count(*) FILTER (WHERE percent_change > 0) AS advancers,
             count(*) FILTER (WHERE percent_change < 0) AS decliners,
             count(*) FILTER (WHERE percent_change = 0) AS unchanged
      FROM s GROUP BY trade_date)
SELECT trade_date, advancers, decliners, unchanged,
       CAST(sum(advancers - decliners) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ad_line
FROM d"""

KPI_MARKET_SUMMARY_DAILY_SQL = f"""WITH {SNAPSHOTS}
SELECT trade_date, count(DISTINCT stock_symbol) AS companies_traded,
       CAST(sum(coalesce(volume, 0)) AS BIGINT) AS total_volume,
       {exact_mean("closing_price", 4, 4, "DECIMAL(22,4)")} AS avg_close_price
FROM s GROUP BY trade_date"""

KPI_COMPANY_MOMENTUM_SQL = f"""WITH {SNAPSHOTS},
m AS (
  SELECT s.stock_symbol, s.trade_date, s.closing_price, s.percent_change,
         (SELECT p.closing_price FROM s p WHERE p.stock_symbol = s.stock_symbol AND p.trade_date <= s.trade_date - 7
          ORDER BY p.trade_date DESC LIMIT 1) AS c7,
         (SELECT p.closing_price FROM s p WHERE p.stock_symbol = s.stock_symbol AND p.trade_date <= s.trade_date - 30
          ORDER BY p.trade_date DESC LIMIT 1) AS c30
  FROM s)
SELECT stock_symbol, trade_date, md5(stock_symbol) AS company_key, closing_price AS close_price,
       percent_change AS daily_return_pct,
       {ratio_pct("closing_price - c7", "c7", 4, "DECIMAL(38,4)")} AS pct_change_7d,
       {ratio_pct("closing_price - c30", "c30", 4, "DECIMAL(38,4)")} AS pct_change_30d
FROM m"""

KPI_VOLATILITY_METRICS_SQL = f"""WITH {SNAPSHOTS},
w AS (
  SELECT a.stock_symbol, a.trade_date,
         stddev_samp(CAST(b.percent_change AS DOUBLE)) AS sd,
         sum({units("b.percent_change", 4)}) AS su, CAST(count(b.percent_change) AS HUGEINT) AS n
  FROM s a JOIN s b ON a.stock_symbol = b.stock_symbol AND b.trade_date BETWEEN a.trade_date - 29 AND a.trade_date
  GROUP BY a.stock_symbol, a.trade_date)
SELECT stock_symbol, trade_date, round(sd, 6) AS stddev_pct_change_30d,
       CAST({scaled(rdiv("(su * 100)", "n"), 6, "DECIMAL(24,6)")} AS DOUBLE) AS avg_return_30d
FROM w"""

KPI_LIQUIDITY_METRICS_SQL = f"""WITH {SNAPSHOTS},
w AS (
  SELECT a.stock_symbol, a.trade_date, a.volume,
         sum(CAST(b.volume AS HUGEINT)) FILTER (WHERE b.trade_date >= a.trade_date - 6) AS s7,
         CAST(count(b.volume) FILTER (WHERE b.trade_date >= a.trade_date - 6) AS HUGEINT) AS n7,
         sum(CAST(b.volume AS HUGEINT)) AS s30, CAST(count(b.volume) AS HUGEINT) AS n30
  FROM s a JOIN s b ON a.stock_symbol = b.stock_symbol AND b.trade_date BETWEEN a.trade_date - 29 AND a.trade_date
  GROUP BY a.stock_symbol, a.trade_date, a.volume)
SELECT stock_symbol, trade_date, volume,
       CAST({scaled(rdiv("(s7 * 100)", "n7"), 2, "DECIMAL(24,2)")} AS DOUBLE) AS avg_volume_7d,
       CAST({scaled(rdiv("(s30 * 100)", "n30"), 2, "DECIMAL(24,2)")} AS DOUBLE) AS avg_volume_30d,
       CAST({scaled(rdiv("((CAST(volume AS HUGEINT) * n30 - s30) * 1000000)", "s30"), 4, "DECIMAL(38,4)")} AS DOUBLE)
         AS volume_vs_30d_pct
FROM w"""

REFRESH_INDICATORS_AFTER_CORRECTIONS_SQL = f"""WITH latest AS (
  SELECT * FROM (SELECT {RAW_TEXT}, fetched_at, row_number() OVER (PARTITION BY stock_symbol, as_of_date
                                                                   ORDER BY fetched_at DESC, {TIE_ORDER}) AS rn
                 FROM quote_feed) WHERE rn = 1),
typed AS (SELECT {TYPED}, fetched_at FROM latest),
c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_symbol, trade_date
                                 ORDER BY as_of_date DESC NULLS LAST, stock_date_key) AS rn
    FROM typed WHERE stock_symbol IS NOT NULL AND trade_date IS NOT NULL) WHERE rn = 1),
w AS (
  SELECT a.stock_symbol, a.trade_date, a.closing_price, a.volume,
         stddev_samp(CAST(b.percent_change AS DOUBLE)) AS sd,
         sum({units("b.percent_change", 4)}) AS su, CAST(count(b.percent_change) AS HUGEINT) AS n,
         sum(CAST(b.volume AS HUGEINT)) FILTER (WHERE b.trade_date >= a.trade_date - 6) AS s7,
         CAST(count(b.volume) FILTER (WHERE b.trade_date >= a.trade_date - 6) AS HUGEINT) AS n7,
         sum(CAST(b.volume AS HUGEINT)) AS s30, CAST(count(b.volume) AS HUGEINT) AS n30,
         max(b.fetched_at) AS refreshed_to
  FROM c a JOIN c b ON a.stock_symbol = b.stock_symbol AND b.trade_date BETWEEN a.trade_date - 29 AND a.trade_date
  GROUP BY a.stock_symbol, a.trade_date, a.closing_price, a.volume)
SELECT stock_symbol, trade_date, closing_price, volume, round(sd, 6) AS stddev_pct_change_30d,
       CAST({scaled(rdiv("(su * 100)", "n"), 6, "DECIMAL(24,6)")} AS DOUBLE) AS avg_return_30d,
       CAST({scaled(rdiv("(s7 * 100)", "n7"), 2, "DECIMAL(24,2)")} AS DOUBLE) AS avg_volume_7d,
       CAST({scaled(rdiv("(s30 * 100)", "n30"), 2, "DECIMAL(24,2)")} AS DOUBLE) AS avg_volume_30d,
       CAST(refreshed_to AS TIMESTAMP) AS refreshed_to
FROM w"""

KPI_TOP_GAINERS_LOSERS_SQL = f"""WITH {SNAPSHOTS}
SELECT stock_symbol, company_name, trade_date, closing_price AS ltp, difference_rs AS point_change,
       percent_change AS pct_change
FROM s WHERE trade_date = (SELECT max(trade_date) FROM s)"""

KPI_TOP_TURNOVER_SQL = f"""WITH {SNAPSHOTS}
SELECT stock_symbol, company_name, trade_date, amount AS turnover, volume, closing_price AS ltp
FROM s WHERE trade_date = (SELECT max(trade_date) FROM s)"""


def _movers_sql(days: int, pct: str, direction: str) -> str:
    return f"""WITH {SNAPSHOTS},
l AS (SELECT *, lag(closing_price, {days}) OVER (PARTITION BY stock_symbol ORDER BY trade_date) AS c_before FROM s),
m AS (SELECT stock_symbol, company_name, trade_date, closing_price AS ltp,
             {ratio_pct("closing_price - c_before", "c_before", 4, "DECIMAL(38,4)")} AS {pct}
      FROM l WHERE trade_date = (SELECT max(trade_date) FROM s))
SELECT *, CASE WHEN {pct} > 0 THEN 'Gain' WHEN {pct} < 0 THEN 'Loss' WHEN {pct} = 0 THEN 'Flat' END AS {direction}
FROM m"""


KPI_WEEKLY_MOVERS_SQL = _movers_sql(7, "pct_change_7d", "weekly_direction")
KPI_MONTHLY_MOVERS_SQL = _movers_sql(30, "pct_change_30d", "monthly_direction")

HISTORICAL_MARKET_SUMMARY_SQL = f"""WITH {HISTORY}
SELECT count(DISTINCT stock_symbol) AS total_stocks, count(DISTINCT trade_date) AS no_of_day,
       CAST(sum(coalesce(volume, 0)) AS BIGINT) AS total_volume,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(32,4)) AS total_amount,
       {exact_mean("percent_change", 4, 6, "DECIMAL(24,6)")} AS avg_return,
       CAST(sum(CASE WHEN percent_change > 0 THEN 1 ELSE 0 END) AS BIGINT) AS gain_stocks,
       CAST(sum(CASE WHEN percent_change < 0 THEN 1 ELSE 0 END) AS BIGINT) AS loss_stocks
FROM hist"""

HISTORICAL_TOP_TURNOVER_SQL = f"""WITH {HISTORY},
g AS (SELECT stock_symbol, company_name, count(DISTINCT trade_date) AS no_of_day,
             CAST(sum(coalesce(amount, 0)) AS DECIMAL(32,4)) AS total_amount,
             {exact_mean("coalesce(amount, 0)", 4, 2, "DECIMAL(24,2)")} AS avg_amount,
             CAST(max(coalesce(amount, 0)) AS DECIMAL(22,4)) AS max_amount
      FROM hist GROUP BY stock_symbol, company_name)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY total_amount DESC, stock_symbol ASC NULLS LAST,
                                                  company_name ASC NULLS LAST) AS INTEGER) AS rank FROM g)
WHERE rank <= 10"""

HISTORICAL_TOP_VOLUME_SQL = f"""WITH {HISTORY},
g AS (SELECT stock_symbol, company_name, count(DISTINCT trade_date) AS no_of_day,
             CAST(sum(coalesce(volume, 0)) AS BIGINT) AS total_volume,
             {exact_mean("coalesce(volume, 0)", 0, 2, "DECIMAL(24,2)")} AS avg_volume,
             CAST(max(coalesce(volume, 0)) AS BIGINT) AS max_volume
      FROM hist GROUP BY stock_symbol, company_name)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY total_volume DESC, stock_symbol ASC NULLS LAST,
                                                  company_name ASC NULLS LAST) AS INTEGER) AS rank FROM g)
WHERE rank <= 10"""

HISTORICAL_VOLATILITY_SQL = f"""WITH {HISTORY},
g AS (SELECT stock_symbol, company_name, count(DISTINCT trade_date) AS total_trading_days,
             round(stddev_samp(CAST(percent_change AS DOUBLE)), 6) AS daily_volatility_sd,
             round(stddev_samp(CAST(percent_change AS DOUBLE)) * sqrt(252), 6) AS annualized_volatility_sd,
             CAST({exact_mean("percent_change", 4, 6, "DECIMAL(24,6)")} AS DOUBLE) AS avg_daily_return_pct,
             CAST(max(percent_change) AS DECIMAL(18,4)) AS max_single_day_gain_pct
      FROM hist WHERE percent_change IS NOT NULL GROUP BY stock_symbol, company_name
      HAVING count(DISTINCT trade_date) > 1)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY annualized_volatility_sd DESC NULLS LAST,
                                                  stock_symbol ASC NULLS LAST, company_name ASC NULLS LAST) AS INTEGER) AS rank
               FROM g)
WHERE rank <= 10"""

HISTORICAL_MOVERS_SQL = f"""WITH {HISTORY},
g AS (SELECT stock_symbol, company_name, count(DISTINCT trade_date) AS no_of_day,
             {exact_mean("percent_change", 4, 6, "DECIMAL(24,6)")} AS avg_percent_change,
             count(*) FILTER (WHERE percent_change > 0) AS gain_days,
             count(*) FILTER (WHERE percent_change < 0) AS loss_days,
             {exact_mean("difference_rs", 4, 6, "DECIMAL(24,6)")} AS change_rs,
             {exact_mean("volume", 0, 2, "DECIMAL(24,2)")} AS avg_volume
      FROM hist GROUP BY stock_symbol, company_name),
r AS (SELECT *, row_number() OVER (ORDER BY avg_percent_change DESC NULLS LAST, stock_symbol ASC NULLS LAST,
                                            company_name ASC NULLS LAST) AS up,
                row_number() OVER (ORDER BY avg_percent_change ASC NULLS LAST, stock_symbol ASC NULLS LAST,
                                            company_name ASC NULLS LAST) AS down
      FROM g)
SELECT * EXCLUDE (up, down), CAST(up AS INTEGER) AS rank, 'gainer' AS side FROM r WHERE up <= 100
UNION ALL
SELECT * EXCLUDE (up, down), CAST(down AS INTEGER) AS rank, 'loser' AS side FROM r WHERE down <= 100"""

HISTORICAL_RANGE_VOLATILITY_SQL = f"""WITH {HISTORY},
rows_v AS (SELECT *, max_price - min_price AS r,
                  {ratio_pct("max_price - min_price", "previous_closing", 12, "DECIMAL(38,12)")} AS v
           FROM hist WHERE max_price IS NOT NULL AND min_price IS NOT NULL),
g AS (SELECT stock_symbol, company_name, count(DISTINCT trade_date) AS no_of_day,
             {exact_mean("r", 4, 4, "DECIMAL(24,4)")} AS avg_true_range,
             {exact_mean("v", 12, 12, "DECIMAL(38,12)")} AS avg_v,
             max(v) AS max_v
      FROM rows_v GROUP BY stock_symbol, company_name)
SELECT stock_symbol, company_name, no_of_day, avg_true_range,
       CAST(round(avg_v, 4) AS DECIMAL(38,4)) AS avg_volatility_pct,
       CAST(round(max_v, 4) AS DECIMAL(38,4)) AS max_volatility_pct, rank
FROM (SELECT *, CAST(row_number() OVER (ORDER BY avg_v DESC NULLS LAST, stock_symbol ASC NULLS LAST,
                                         company_name ASC NULLS LAST) AS INTEGER) AS rank FROM g)
WHERE rank <= 10"""

STAGE_HOLDINGS_SQL = f"""WITH {STAGED_HOLDINGS}
SELECT broker_id, symbol, transaction_type, quantity, scraped_at, scraped_date, period_range FROM stg_h"""

BROKER_POSITIONS_SQL = f"""WITH {positions(True)}
SELECT * FROM pos"""

BROKER_POSITIONS_BACKFILL_SQL = f"""WITH {positions(False)}
SELECT * FROM pos"""


def _sentiment(latest_only: bool) -> str:
    return f"""{positions(latest_only)},
tot AS (SELECT scraped_date, period_range, symbol, CAST(sum(buy_qty) AS BIGINT) AS total_buy_qty,
               CAST(sum(sell_qty) AS BIGINT) AS total_sell_qty FROM pos GROUP BY scraped_date, period_range, symbol),
rk AS (SELECT *, row_number() OVER (PARTITION BY scraped_date, symbol ORDER BY net_qty DESC, broker_id ASC NULLS LAST,
                                    period_range ASC NULLS LAST) AS br,
                 row_number() OVER (PARTITION BY scraped_date, symbol ORDER BY net_qty ASC, broker_id ASC NULLS LAST,
                                    period_range ASC NULLS LAST) AS dr
       FROM pos),
leaders AS (SELECT scraped_date, symbol, period_range,
                max(CASE WHEN br = 1 THEN broker_id || ' (' || CAST(net_qty AS VARCHAR) || ')' END) AS rank_1_buyer,
                max(CASE WHEN br = 2 THEN broker_id || ' (' || CAST(net_qty AS VARCHAR) || ')' END) AS rank_2_buyer,
                max(CASE WHEN br = 3 THEN broker_id || ' (' || CAST(net_qty AS VARCHAR) || ')' END) AS rank_3_buyer,
                max(CASE WHEN dr = 1 THEN broker_id || ' (' || CAST(abs(net_qty) AS VARCHAR) || ')' END) AS rank_1_dumper,
                max(CASE WHEN dr = 2 THEN broker_id || ' (' || CAST(abs(net_qty) AS VARCHAR) || ')' END) AS rank_2_dumper,
                max(CASE WHEN dr = 3 THEN broker_id || ' (' || CAST(abs(net_qty) AS VARCHAR) || ')' END) AS rank_3_dumper
         FROM rk GROUP BY scraped_date, symbol, period_range),
sent AS (
  SELECT t.scraped_date, t.period_range, t.symbol, t.total_buy_qty, t.total_sell_qty,
         {scaled(rdiv("(CAST(t.total_buy_qty AS HUGEINT) * 10000)", "(CAST(t.total_buy_qty AS HUGEINT) + t.total_sell_qty)"), 2, "DECIMAL(5,2)")} AS weekly_buy_pressure_pct,
         {scaled(rdiv("(CAST(t.total_sell_qty AS HUGEINT) * 10000)", "(CAST(t.total_buy_qty AS HUGEINT) + t.total_sell_qty)"), 2, "DECIMAL(5,2)")} AS weekly_sell_pressure_pct,
         l.rank_1_buyer, l.rank_2_buyer, l.rank_3_buyer, l.rank_1_dumper, l.rank_2_dumper, l.rank_3_dumper,
         CASE WHEN t.total_buy_qty + t.total_sell_qty > 0
                   AND 100 * CAST(t.total_buy_qty AS HUGEINT) >= 60 * (CAST(t.total_buy_qty AS HUGEINT) + t.total_sell_qty) THEN 'BULLISH'
              WHEN t.total_buy_qty + t.total_sell_qty > 0
                   AND 100 * CAST(t.total_sell_qty AS HUGEINT) >= 60 * (CAST(t.total_buy_qty AS HUGEINT) + t.total_sell_qty) THEN 'BEARISH'
              ELSE 'NEUTRAL' END AS sentiment_status
  FROM tot t LEFT JOIN leaders l ON t.scraped_date = l.scraped_date AND t.period_range = l.period_range AND t.symbol = l.symbol)"""


BROKER_SENTIMENT_SQL = f"""WITH {_sentiment(True)}
SELECT * FROM sent"""

BROKER_LEADERBOARD_SQL = f"""WITH {positions(True)},
b AS (SELECT period_range, broker_id, CAST(sum(buy_qty) AS BIGINT) AS buy_qty, CAST(sum(sell_qty) AS BIGINT) AS sell_qty,
             CAST(sum(net_qty) AS BIGINT) AS net_qty, count(DISTINCT symbol) AS symbols
      FROM pos GROUP BY period_range, broker_id)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY period_range ORDER BY net_qty DESC,
                                                  broker_id ASC NULLS LAST) AS INTEGER) AS rank FROM b)
WHERE rank <= 10"""

BROKER_MARKET_SHARE_SQL = f"""WITH {positions(False)},
g AS (SELECT scraped_date, broker_id, CAST(sum(buy_qty + sell_qty) AS BIGINT) AS gross_qty
      FROM pos GROUP BY scraped_date, broker_id),
t AS (SELECT *, sum(CAST(gross_qty AS HUGEINT)) OVER (PARTITION BY scraped_date) AS day_total FROM g)
SELECT scraped_date, broker_id, gross_qty,
       {scaled(rdiv("(CAST(gross_qty AS HUGEINT) * 1000000)", "day_total"), 4, "DECIMAL(38,4)")} AS share_pct
FROM t"""

BROKER_NET_STREAKS_SQL = f"""WITH {positions(False)},
daily AS (SELECT symbol, broker_id, scraped_date, sum(net_qty) AS net FROM pos
          GROUP BY symbol, broker_id, scraped_date),
days AS (SELECT symbol, scraped_date, row_number() OVER (PARTITION BY symbol ORDER BY scraped_date) AS day_no
         FROM (SELECT DISTINCT symbol, scraped_date FROM pos)),
plus AS (SELECT d.symbol, d.broker_id, d.scraped_date, days.day_no FROM daily d JOIN days USING (symbol, scraped_date)
         WHERE d.net > 0),
runs AS (SELECT symbol, broker_id, day_no - row_number() OVER (PARTITION BY symbol, broker_id ORDER BY day_no) AS grp,
                scraped_date FROM plus),
lens AS (SELECT symbol, broker_id, grp, CAST(count(*) AS INTEGER) AS longest_streak, max(scraped_date) AS streak_end
         FROM runs GROUP BY symbol, broker_id, grp)
SELECT symbol, broker_id, longest_streak, streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, broker_id ORDER BY longest_streak DESC, streak_end DESC) AS rn
  FROM lens) WHERE rn = 1"""

SENTIMENT_FORWARD_RETURNS_SQL = f"""WITH {_sentiment(False)}, {SNAPSHOTS},
f AS (
  SELECT sent.sentiment_status,
         (SELECT p.closing_price FROM s p WHERE p.stock_symbol = sent.symbol AND p.trade_date <= sent.scraped_date
          ORDER BY p.trade_date DESC LIMIT 1) AS c0,
         (SELECT p.closing_price FROM s p WHERE p.stock_symbol = sent.symbol AND p.trade_date > sent.scraped_date
          ORDER BY p.trade_date ASC LIMIT 1) AS c1
  FROM sent),
fw AS (SELECT sentiment_status, {ratio_pct("c1 - c0", "c0", 12, "DECIMAL(38,12)")} AS fwd FROM f)
SELECT sentiment_status, count(fwd) AS signals,
       CAST({exact_mean("fwd", 12, 4, "DECIMAL(24,4)")} AS DOUBLE) AS avg_forward_pct,
       CAST({scaled(rdiv("(CAST(count(*) FILTER (WHERE fwd > 0) AS HUGEINT) * 10000)", "CAST(count(fwd) AS HUGEINT)"), 2, "DECIMAL(10,2)")} AS DOUBLE) AS hit_rate_pct
FROM fw GROUP BY sentiment_status"""

BROKERS_BUYING_TOGETHER_SQL = f"""WITH {positions(False)},
bought AS (SELECT scraped_date, symbol, broker_id FROM pos WHERE broker_id IS NOT NULL
           GROUP BY scraped_date, symbol, broker_id HAVING sum(net_qty) > 0),
n AS (SELECT broker_id, count(*) AS bought FROM bought GROUP BY broker_id),
b AS (SELECT x.broker_id AS broker_a, y.broker_id AS broker_b, count(*) AS bought_together
      FROM bought x JOIN bought y ON x.scraped_date IS NOT DISTINCT FROM y.scraped_date AND x.symbol = y.symbol
       AND x.broker_id < y.broker_id GROUP BY x.broker_id, y.broker_id)
SELECT broker_a, broker_b, na.bought AS bought_a, nb.bought AS bought_b, bought_together,
       {scaled(rdiv("(bought_together * 1000000)", "(na.bought + nb.bought - bought_together)"), 4, "DECIMAL(7,4)")} AS overlap_pct
FROM b JOIN n na ON na.broker_id = broker_a JOIN n nb ON nb.broker_id = broker_b"""

SECTOR_INDICES_SQL = f"""WITH {SNAPSHOTS},
named AS (SELECT s.*, (SELECT l.sector_name FROM company_listings l
                       WHERE l.stock_symbol = s.stock_symbol AND l.effective_from <= s.trade_date
                       ORDER BY l.effective_from DESC, l.listing_id DESC LIMIT 1) AS sector_name FROM s),
d AS (SELECT sector_name, trade_date, count(*) AS stocks, CAST(sum(coalesce(amount, 0)) AS DECIMAL(32,4)) AS total_amount,
             CAST(sum(percent_change) AS DOUBLE) / nullif(count(percent_change), 0) AS return_pct
      FROM named GROUP BY sector_name, trade_date)
SELECT sector_name, trade_date, stocks, total_amount, return_pct,
       100 * product(1 + coalesce(return_pct, 0) / 100) OVER (PARTITION BY sector_name ORDER BY trade_date) AS index_level
FROM d"""

NEW_LISTING_RETURNS_SQL = f"""WITH {SNAPSHOTS},
new AS (SELECT stock_symbol, min(listing_date) AS listing_date FROM company_listings GROUP BY stock_symbol
        HAVING min(listing_date) >= (SELECT min(trade_date) FROM s)),
t AS (SELECT n.*, s.trade_date, s.closing_price FROM new n LEFT JOIN s
      ON s.stock_symbol = n.stock_symbol AND s.trade_date >= n.listing_date AND s.closing_price IS NOT NULL),
g AS (SELECT stock_symbol, listing_date, count(trade_date) AS trading_days,
             min(trade_date) AS first_trade_date, arg_min(closing_price, trade_date) AS first_close,
             max(trade_date) AS last_trade_date, arg_max(closing_price, trade_date) AS last_close,
             max(closing_price) AS high_close FROM t GROUP BY stock_symbol, listing_date)
SELECT *, {ratio_pct("last_close - first_close", "first_close", 4, "DECIMAL(38,4)")} AS return_pct FROM g"""

STOCK_MARKET_BETA_SQL = f"""WITH {SNAPSHOTS},
r AS (SELECT stock_symbol, trade_date, percent_change FROM s WHERE percent_change IS NOT NULL),
market AS (SELECT trade_date, CAST({exact_mean("percent_change", 4, 6, "DECIMAL(24,6)")} AS DOUBLE) AS m FROM r GROUP BY trade_date),
g AS (SELECT stock_symbol, count(*) AS trading_days, count(DISTINCT m) > 1 AS moved, count(DISTINCT percent_change) > 1 AS own,
             covar_pop(CAST(percent_change AS DOUBLE), m) AS c, var_pop(m) AS vm, var_pop(CAST(percent_change AS DOUBLE)) AS vr,
             avg(CAST(percent_change AS DOUBLE)) AS mean_r, avg(m) AS mean_m
      FROM r JOIN market USING (trade_date) GROUP BY stock_symbol)
SELECT stock_symbol, trading_days, CASE WHEN moved THEN round(c / vm, 6) END AS beta,
       CASE WHEN moved THEN round(mean_r - c / vm * mean_m, 6) END AS alpha_pct,
       CASE WHEN moved AND own THEN round(c * c / (vm * vr), 6) END AS r_squared
FROM g"""

_REVISED = [c for c in (RAW_TEXT + ", data_type").split(", ") if c not in ("stock_symbol", "as_of_date")]
QUOTE_REVISIONS_SQL = f"""WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock_symbol, as_of_date, fetched_at
                                              ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in _REVISED)}) AS rn
                 FROM quote_feed WHERE stock_symbol <> '' AND as_of_date <> '') WHERE rn = 1),
steps AS (SELECT *, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in _REVISED)}, row_number() OVER w AS version
          FROM v WINDOW w AS (PARTITION BY stock_symbol, as_of_date ORDER BY fetched_at))
""" + " UNION ALL ".join(
    f"SELECT stock_symbol, as_of_date, fetched_at AS revised_at, '{c}' AS column_name, old_{c} AS old_value, {c} AS new_value "
    f"FROM steps WHERE version > 1 AND {c} IS DISTINCT FROM old_{c}"
    for c in _REVISED
)

HOLDINGS_LOAD_LEDGER_SQL = """WITH d AS (
  SELECT CAST(TRY_CAST(scraped_at AS TIMESTAMP) AS DATE) AS load_date, count(*) AS added_rows
  FROM broker_holdings WHERE TRY_CAST(scraped_at AS TIMESTAMP) IS NOT NULL GROUP BY 1)
SELECT load_date, added_rows,
       CAST(sum(added_rows) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_rows
FROM d"""

WRITE_HOLDING_EXTRACT_FILES_SQL = """SELECT CAST(TRY_CAST(scraped_at AS TIMESTAMP) AS DATE) AS run_date, count(*) AS rows
FROM broker_holdings WHERE TRY_CAST(scraped_at AS TIMESTAMP) IS NOT NULL GROUP BY 1"""

HOLDINGS_AVRO_ROUNDTRIP_SQL = """SELECT broker, quantity, type, symbol, period_range, scraped_at FROM broker_holdings"""

APPEND_HOLDINGS_LAKE_SQL = """SELECT broker, CAST(round(quantity) AS BIGINT) AS quantity, type, symbol, period_range,
       TRY_CAST(scraped_at AS TIMESTAMP) AS scraped_at FROM broker_holdings"""

QUOTES_FROM_DATABASE_SQL = f"""SELECT {RAW_TEXT}, data_type, fetched_at FROM quote_feed"""

EXPORT_QUOTES_BY_DAY_SQL = f"""WITH {HISTORY}
SELECT strftime(trade_date, '%Y') AS year, strftime(trade_date, '%m') AS month, strftime(trade_date, '%d') AS day,
       trade_date, count(*) AS rows
FROM hist WHERE trade_date IS NOT NULL GROUP BY trade_date"""

EXPORT_QUOTES_BY_DAY_COUNTS_SQL = f"""WITH {HISTORY},
d AS (SELECT trade_date, count(*) AS rows_before, count(DISTINCT stock_symbol) + max(CAST(stock_symbol IS NULL AS INTEGER)) AS symbols,
             trade_date >= (SELECT max(trade_date) FROM hist) - 7 AS replaced
      FROM hist WHERE trade_date IS NOT NULL GROUP BY trade_date)
SELECT strftime(trade_date, 'year=%Y/month=%m/day=%d') AS folder, trade_date, rows_before,
       CASE WHEN replaced THEN symbols ELSE rows_before END AS rows, replaced
FROM d"""

EXPORT_RECENT_QUOTES_SQL = f"""WITH {HISTORY}
SELECT strftime(trade_date, '%Y') AS year, strftime(trade_date, '%m') AS month, strftime(trade_date, '%d') AS day,
       trade_date, count(*) AS rows
FROM hist WHERE trade_date IS NOT NULL AND trade_date >= DATE '2026-06-30' - 7 GROUP BY trade_date"""

INGEST_SYMBOL_PAGES_SQL = """WITH blocks AS (
  SELECT page_id, fetched_at,
         regexp_extract(html, '(?is)<ul[^>]*class\\s*=\\s*["''](?:[^"'']*\\s)?select2-results__options(?:\\s[^"'']*)?["''][^>]*>(.*?)</ul>', 1) AS ul
  FROM symbol_pages),
items AS (
  SELECT page_id, fetched_at,
         regexp_extract_all(ul, '(?is)<li[^>]*class\\s*=\\s*["''](?:[^"'']*\\s)?select2-results__option(?:\\s[^"'']*)?["''][^>]*>(.*?)</li>', 1) AS li
  FROM blocks),
flat AS (
  SELECT page_id, fetched_at,
         list_filter(list_transform(li, lambda x: regexp_replace(regexp_replace(x, '<[^>]*>', '', 'g'), '^\\s+|\\s+$', '', 'g')),
                     lambda x: x <> '' AND NOT contains(x, 'Select Symbol')) AS kept
  FROM items)
SELECT page_id, fetched_at, CAST(generate_subscripts(kept, 1) AS INTEGER) AS position, unnest(kept) AS symbol FROM flat"""

ADJUSTED_PRICE_HISTORY_SQL = f"""WITH {SNAPSHOTS},
l AS (SELECT stock_symbol, trade_date, closing_price, previous_closing AS stated,
             lag(closing_price) OVER (PARTITION BY stock_symbol ORDER BY trade_date) AS last_close FROM s),
a AS (SELECT *, CASE WHEN stated > 0 AND last_close > 0 THEN CAST(stated AS DOUBLE) / CAST(last_close AS DOUBLE) ELSE 1 END AS adjustment FROM l)
SELECT stock_symbol, trade_date, closing_price, adjustment,
       closing_price * coalesce((SELECT product(b.adjustment) FROM a b WHERE b.stock_symbol = a.stock_symbol AND b.trade_date > a.trade_date), 1) AS adjusted_close
FROM a"""

DISTINCT_BROKERS_ANY_PERIOD_SQL = f"""WITH {positions(False)},
p AS (SELECT symbol, broker_id, date_trunc('month', scraped_date) AS m, buy_qty > 0 AS b, sell_qty > 0 AS s FROM pos
      WHERE broker_id IS NOT NULL AND scraped_date IS NOT NULL),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM p), (SELECT max(m) FROM p), INTERVAL 1 MONTH)) AS m),
d AS (SELECT f.m AS from_month, t.m AS to_month, symbol, broker_id, bool_or(b) AS b, bool_or(s) AS s
      FROM months f JOIN months t ON f.m <= t.m JOIN p ON p.m BETWEEN f.m AND t.m GROUP BY ALL)
SELECT symbol, CAST(from_month AS DATE) AS from_month, CAST(to_month AS DATE) AS to_month, count(*) FILTER (b) AS buyers,
       count(*) FILTER (s) AS sellers, count(*) FILTER (b AND s) AS both_sides
FROM d GROUP BY ALL"""

STOCKS_ON_THE_FRONTIER_SQL = f"""WITH {SNAPSHOTS},
g AS (SELECT stock_symbol, {exact_mean("percent_change", 4, 6, "DECIMAL(24,6)")} AS avg_return_pct,
             round(stddev_samp(CAST(percent_change AS DOUBLE)), 6) AS volatility_pct, CAST(sum(coalesce(amount, 0)) AS DECIMAL(32,4)) AS total_amount
      FROM s WHERE percent_change IS NOT NULL GROUP BY stock_symbol HAVING count(*) > 1)
SELECT * FROM g WHERE NOT EXISTS (
  SELECT 1 FROM g o WHERE o.avg_return_pct >= g.avg_return_pct AND o.total_amount >= g.total_amount AND o.volatility_pct <= g.volatility_pct
     AND (o.avg_return_pct > g.avg_return_pct OR o.total_amount > g.total_amount OR o.volatility_pct < g.volatility_pct))"""

COMPANY_NAME_MATCHES_SQL = r"""WITH n AS (
  SELECT company_id AS id, stock_symbol,
         array_to_string(list_filter(regexp_split_to_array(lower(company_name), '[\s.]+'), lambda w: w NOT IN ('', 'ltd', 'limited')), ' ') AS name
  FROM company_feed WHERE company_id IS NOT NULL),
t AS (SELECT DISTINCT id, list_distinct(list_transform(generate_series(1, greatest(length(name) - 2, 1)), lambda i: substr(name, CAST(i AS INTEGER), 3))) AS seq
      FROM n WHERE name <> ''),
c AS (SELECT a.id AS a, b.id AS b, len(list_intersect(a.seq, b.seq)) AS both_have, len(a.seq) + len(b.seq) AS total
      FROM t a JOIN t b ON a.id < b.id),
m AS (SELECT a, b, max(both_have / (total - both_have)) AS similarity FROM c WHERE 10 * both_have >= 8 * (total - both_have) GROUP BY a, b)
SELECT a AS company_id_a, b AS company_id_b, similarity,
       EXISTS (SELECT 1 FROM n x JOIN n y ON x.stock_symbol = y.stock_symbol WHERE x.id = a AND y.id = b) AS shared_symbol
FROM m"""

MISSED_SCRAPES_SQL = f"""WITH lists AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS fetched, symbol FROM ({INGEST_SYMBOL_PAGES_SQL})),
h AS (SELECT DISTINCT symbol, CAST(TRY_CAST(scraped_at AS TIMESTAMP) AS DATE) AS d FROM broker_holdings WHERE TRY_CAST(scraped_at AS TIMESTAMP) IS NOT NULL),
days AS (SELECT d, (SELECT max(fetched) FROM lists WHERE fetched <= d) AS fetched FROM (SELECT DISTINCT d FROM h)),
gone AS (SELECT d, symbol, (SELECT max(h.d) FROM h WHERE h.symbol = lists.symbol AND h.d < days.d) AS last_d
         FROM days JOIN lists USING (fetched) WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.symbol = lists.symbol AND h.d = days.d))
SELECT d AS scraped_date, symbol, last_d AS last_scraped_date,
       (SELECT count(*) FROM days x WHERE x.d <= gone.d AND (gone.last_d IS NULL OR x.d > gone.last_d)) AS missed_dates
FROM gone"""

# Queries whose expected rows the SQL above states exactly (no run timestamp in the output).
EXACT = {
    "dim_company": DIM_COMPANY_SQL,
    "dim_market": DIM_MARKET_SQL,
    "stage_companies": STAGE_COMPANIES_SQL,
    "repeated_company_symbols": REPEATED_COMPANY_SYMBOLS_SQL,
    "symbol_name_conflicts": SYMBOL_NAME_CONFLICTS_SQL,
    "daily_closing_snapshots": DAILY_CLOSING_SNAPSHOTS_SQL,
    "weekly_ohlcv": WEEKLY_OHLCV_SQL,
    "sector_daily_summary": SECTOR_DAILY_SUMMARY_SQL,
    "price_band_distribution": PRICE_BAND_DISTRIBUTION_SQL,
    "market_breadth_line": MARKET_BREADTH_LINE_SQL,
    "kpi_market_summary_daily": KPI_MARKET_SUMMARY_DAILY_SQL,
    "kpi_company_momentum": KPI_COMPANY_MOMENTUM_SQL,
    "kpi_volatility_metrics": KPI_VOLATILITY_METRICS_SQL,
    "kpi_liquidity_metrics": KPI_LIQUIDITY_METRICS_SQL,
    "kpi_top_gainers_losers": KPI_TOP_GAINERS_LOSERS_SQL,
    "kpi_top_turnover": KPI_TOP_TURNOVER_SQL,
    "kpi_weekly_movers": KPI_WEEKLY_MOVERS_SQL,
    "kpi_monthly_movers": KPI_MONTHLY_MOVERS_SQL,
    "daily_market_summary": DAILY_MARKET_SUMMARY_SQL,
    "top_turnover": TOP_TURNOVER_SQL,
    "top_volume": TOP_VOLUME_SQL,
    "most_volatile": MOST_VOLATILE_SQL,
    "top_movers": TOP_MOVERS_SQL,
    "historical_market_summary": HISTORICAL_MARKET_SUMMARY_SQL,
    "historical_top_turnover": HISTORICAL_TOP_TURNOVER_SQL,
    "historical_top_volume": HISTORICAL_TOP_VOLUME_SQL,
    "historical_volatility": HISTORICAL_VOLATILITY_SQL,
    "historical_movers": HISTORICAL_MOVERS_SQL,
    "historical_range_volatility": HISTORICAL_RANGE_VOLATILITY_SQL,
    "stage_holdings": STAGE_HOLDINGS_SQL,
    "broker_positions": BROKER_POSITIONS_SQL,
    "broker_positions_backfill": BROKER_POSITIONS_BACKFILL_SQL,
    "broker_sentiment": BROKER_SENTIMENT_SQL,
    "broker_leaderboard": BROKER_LEADERBOARD_SQL,
    "broker_market_share": BROKER_MARKET_SHARE_SQL,
    "broker_net_streaks": BROKER_NET_STREAKS_SQL,
    "sentiment_forward_returns": SENTIMENT_FORWARD_RETURNS_SQL,
    "holdings_load_ledger": HOLDINGS_LOAD_LEDGER_SQL,
    "write_holding_extract_files": WRITE_HOLDING_EXTRACT_FILES_SQL,
    "holdings_avro_roundtrip": HOLDINGS_AVRO_ROUNDTRIP_SQL,
    "append_holdings_lake": APPEND_HOLDINGS_LAKE_SQL,
    "export_quotes_by_day": EXPORT_QUOTES_BY_DAY_SQL,
    "export_recent_quotes": EXPORT_RECENT_QUOTES_SQL,
    "ingest_symbol_pages": INGEST_SYMBOL_PAGES_SQL,
}
