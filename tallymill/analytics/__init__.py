"""Reports and audits. Each takes one or more DataFrames and returns a DataFrame."""
