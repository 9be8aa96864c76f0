"""Analyses over trace tables: each takes DataFrames and returns a lazy DataFrame.

Every analysis module also offers a ``*_job(spark, folder)`` entry that reads the
tables it needs from a folder of Parquet trace tables.
"""
