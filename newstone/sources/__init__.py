"""Input schemas, file readers and output tables."""
