"""Data quality checks and profiles that identify issues and their causes."""
