"""Jobs that manage the file layout of the trip tables."""
