date IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume >= 0 AND high >= low
