"""Point-in-time views, lookups and panels for backtesting without look-ahead bias."""
