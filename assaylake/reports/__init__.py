"""Reports and dashboard metrics over cleaned results.

Each report joins only the attributes it needs (status, category, patient), and aggregates before
joining where possible.
"""
