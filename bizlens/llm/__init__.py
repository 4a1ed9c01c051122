"""Operators of a training-text pipeline: cleaning, near duplicates, search, scoring, mixing, packing.

Each module holds one operator with a general interface on DataFrames and,
at its end, a job ``name(spark, data_dir)`` that applies it to a whole table.
"""
