"""Every job and report as a function of a session and a folder of tables.

These are for looking at a data set without changing it. Reports read the folder; jobs run for real,
but on a trial store in the shared scratch folder, and return the state that they leave there.
"""
