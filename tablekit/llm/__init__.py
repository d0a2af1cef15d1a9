"""Preparing text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; ``reports`` applies them to the
stored tables. Text columns are always read whole, and a missing text counts as empty.
"""
