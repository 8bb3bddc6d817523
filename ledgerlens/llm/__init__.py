"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own parameters and result columns;
``queries`` applies them to a folder of tables. Operators take a DataFrame,
select the columns they need by name, and return new DataFrames, so further
columns of the input never clash with theirs.
"""
