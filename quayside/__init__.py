"""Spark jobs that clean, track history for and report on late, incomplete or duplicated feeds."""

__version__ = "0.1.0"
