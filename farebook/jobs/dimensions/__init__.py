"""Jobs that build, maintain, query and audit the SCD Type 2 dimensions."""
