"""Data sources: staged Parquet tables, delivered workbooks and relational databases."""
