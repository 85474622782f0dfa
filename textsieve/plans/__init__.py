"""Whole jobs. Each public job takes a session and the folder holding the input
tables, runs on Spark, writes what it must write below the session's working
folder and returns its result as a DataFrame."""
