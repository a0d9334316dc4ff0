"""Spark analytics for film and television catalogues.

Read the catalogue's raw text tables, clean and type them, link performers to the
titles they are known for, and answer questions about titles, genres, ratings and
performers as lazy DataFrames. See the README for the list of jobs.
"""

__version__ = "0.1.0"
