"""Daily models: staged bars and per-symbol technical indicators."""
