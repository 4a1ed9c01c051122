"""Analytics jobs, one module per business domain.

Every public job takes ``(spark, data_dir)`` -- the folder holding the raw
tables -- and returns a DataFrame; the building blocks take and return
DataFrames so they compose inside larger plans.
"""
