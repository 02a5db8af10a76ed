"""The reports and audits, as functions from DataFrames to DataFrames."""
