"""Jobs that keep tables up to date from a stream."""
