"""Reusable DataFrame operators with logic of their own.

Each takes and returns lazy DataFrames (the exact quantile search is the one
operator that runs small aggregate jobs to find its thresholds).
"""
