"""Runnable jobs over a folder of fleet tables or a set of CSV files."""
