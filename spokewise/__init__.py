"""Marketing analytics for shared-bike services, as PySpark jobs.

The library cleans raw user, trip, pass and feedback extracts into curated tables, keeps those
tables up to date, and builds reports and models for marketing teams.
"""
