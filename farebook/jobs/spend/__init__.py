"""Jobs that report ride spend."""
