"""Jobs that audit bronze trips and their source files."""
