"""Historical signal analysis and trading strategy backtests."""
