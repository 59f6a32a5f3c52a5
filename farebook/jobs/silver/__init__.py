"""Jobs that validate and deduplicate bronze."""
