"""General DataFrame operators: keys, unnesting, lookups, checks and rankings."""
