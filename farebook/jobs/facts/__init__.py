"""Jobs that build trip facts with point-in-time dimension joins and audit the result."""
