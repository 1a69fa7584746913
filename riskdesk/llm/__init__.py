"""Text corpus preparation for language model training.

Each operator takes DataFrames and returns one; ``jobs`` applies them to a directory of tables.
Unless documented otherwise, an operator returns one row per input row, including duplicates,
passes extra columns through, and overwrites input columns that share a name with its outputs.
"""
