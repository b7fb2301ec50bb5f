"""Landed tables, delimited-line parsing and load history."""
