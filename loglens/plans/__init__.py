"""Jobs: each reads the log tables from a folder and returns its result DataFrame."""
