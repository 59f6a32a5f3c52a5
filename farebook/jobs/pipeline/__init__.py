"""Jobs that run the pipeline end to end."""
