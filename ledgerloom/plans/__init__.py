"""Jobs built from the operators: the normalizing load, reports, checks and analytics."""
