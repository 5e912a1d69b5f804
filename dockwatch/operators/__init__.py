"""DataFrame-to-DataFrame operators: transforms, checks, merges and analytics."""
