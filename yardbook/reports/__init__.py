"""Reports and audits. Each takes DataFrames of stored or cleaned rows and returns a DataFrame."""
