-- Every oversold bar is matched with the next overbought one; the earliest bar per match is the purchase.
WITH signals AS (SELECT * FROM $sound_indicators WHERE bar_no > 14)
SELECT buy.symbol, buy.date AS entry_date, buy.close AS entry_price, sell.date AS exit_date, sell.close AS exit_price,
    sell.bar_no - buy.bar_no AS bars_held, 100 * (sell.close - buy.close) / buy.close AS return_pct
FROM (FROM signals WHERE rsi_signal = 'Oversold') buy
ASOF LEFT JOIN (FROM signals WHERE rsi_signal = 'Overbought') sell ON buy.symbol = sell.symbol AND buy.date < sell.date
QUALIFY row_number() OVER (PARTITION BY buy.symbol, sell.date ORDER BY buy.date) = 1
