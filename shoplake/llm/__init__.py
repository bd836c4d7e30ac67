"""Operators for preparing language-model training text.

Each module holds one operator as a function from DataFrames to a DataFrame.
``queries`` applies them to the stored tables.
"""
