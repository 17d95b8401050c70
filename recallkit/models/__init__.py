"""Imputation and forecasting models for recall records."""
