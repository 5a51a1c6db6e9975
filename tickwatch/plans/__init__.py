"""Jobs: each takes a session and the folder that holds the tables."""
