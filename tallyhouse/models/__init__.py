"""Statistical models on the clean tables: driver analysis, estimation, segments and forecasts."""
