"""Read-only reports on recalls, businesses and pipeline health."""
