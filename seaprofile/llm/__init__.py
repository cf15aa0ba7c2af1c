"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents and the names of its id and text
columns; other columns are never read, so any extra column, whatever its name,
does no harm. Nothing else in the library imports this package.
"""
