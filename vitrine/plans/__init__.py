"""Jobs: each function reads the tables under a root folder and returns one result DataFrame."""
