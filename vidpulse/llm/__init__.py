"""Operators of a training-data pipeline: cleaning, deduplication, search, mixing and encoding.

Each module holds one operator and the table job that applies it to a folder of tables.
"""
