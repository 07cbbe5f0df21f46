"""Jobs: each takes a data folder and returns a DataFrame."""
