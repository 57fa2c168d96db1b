"""Spark SQL expression builders shared across jobs.

They take and return SQL strings, so the same definition works in both DataFrame code and
catalog views, which can only be declared in SQL.
"""
