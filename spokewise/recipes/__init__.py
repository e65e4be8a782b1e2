"""Short example queries, each demonstrating one of the building blocks used by the reports.

They run on the full tables of a delivery folder and are a starting point for writing a new report.
"""
