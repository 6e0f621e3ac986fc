"""DataFrame transformations. They write nothing except checkpoints of intermediate results."""
