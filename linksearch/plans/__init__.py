"""Runnable jobs.  Each reads the tables of a data folder and returns a DataFrame.

Jobs that write outputs put them in a fresh folder under the session's shared
checkpoint folder and return what they read back.
"""
