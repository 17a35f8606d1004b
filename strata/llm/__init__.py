"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames.  Text columns are processed whole, null texts count as
empty ones, and only the columns an operator names are read, so extra columns never clash.
"""
