"""The prescriber warehouse: staging, dimensions, fact and reports as lazy
DataFrames built from the generic operators."""
