"""Price data sources: stored tables, vendor replies, landing files and live requests."""
