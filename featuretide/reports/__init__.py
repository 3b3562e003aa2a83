"""Reports that take DataFrames as input and return a DataFrame."""
