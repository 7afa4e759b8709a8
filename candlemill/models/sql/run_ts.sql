TIMESTAMP '2025-06-30 18:30:00'
