SELECT symbol, date, open, high, low, close, volume, file_name, line_no, arrived_at
FROM $load_landing_files JOIN landing_lines USING (file_name, line_no)
WHERE $has_sound_values
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY (arrived_at, file_name, line_no) DESC) = 1
