"""Storage for results: the shared checkpoint directory, catalog tables and incrementally updated tables."""
