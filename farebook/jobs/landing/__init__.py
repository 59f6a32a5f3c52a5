"""Jobs that process landing zone CSV files, sourced from the archive of raw file lines."""
