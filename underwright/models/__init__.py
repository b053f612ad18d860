"""Scoring models: training on Spark ML, tuning, storage, scoring and explanation."""
