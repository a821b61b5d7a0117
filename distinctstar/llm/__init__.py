"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator and the job that applies it to the tables of a
source folder.  Operators take a DataFrame of documents and look only at the
columns they are told to, so further columns never clash with theirs.
"""
