"""Bronze, silver and gold transformations, each building its tables from the previous layer."""
