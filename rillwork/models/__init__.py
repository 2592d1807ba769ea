"""Models and summaries that are trained on historical data, persisted as tables and loaded for inference."""
