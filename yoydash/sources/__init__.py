"""Reading the source tables and publishing the dashboard tables."""
