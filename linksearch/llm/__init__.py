"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a DataFrame -> DataFrame function, and the job
that applies it to a folder of tables.  The rest of the library does not use
this subpackage.
"""
