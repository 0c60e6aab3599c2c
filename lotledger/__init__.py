"""Spark jobs that turn landed auction pages into a conformed table of vehicle sales."""
