SELECT *, if(valid_to < $run_ts - INTERVAL 1 YEAR, 'archive', 'history') AS stored_in FROM price_versions
