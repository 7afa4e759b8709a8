WITH bars AS (
    SELECT *, 100 * (close - open) / open AS return_pct, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous
    FROM $sound_bars
),
days AS (
    SELECT date, count(*) AS symbols,
        count(*) FILTER (close > previous) AS advancers,
        count(*) FILTER (close < previous) AS decliners,
        count(*) FILTER (close = previous) AS unchanged,
        sum(volume) AS total_volume, sum(close * volume) AS turnover, avg(return_pct) AS mean_return_pct,
        first(symbol ORDER BY volume DESC, symbol) AS most_traded
    FROM bars
    GROUP BY date
),
movers AS (
    SELECT date, min(symbol) AS top_mover, arg_min(return_pct, symbol) AS top_mover_return_pct
    FROM (FROM bars QUALIFY abs(return_pct) >= (1 - 1e-9) * max(abs(return_pct)) OVER (PARTITION BY date))
    GROUP BY date
)
SELECT days.*, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line,
    top_mover, top_mover_return_pct
FROM days JOIN movers USING (date)
