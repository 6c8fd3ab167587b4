"""Storage layer: scratch space, restartable stages and incrementally updated tables."""
