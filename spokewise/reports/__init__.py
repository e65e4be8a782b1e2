"""Report functions that take curated tables and return DataFrames. They work on both snapshots and lazy views."""
