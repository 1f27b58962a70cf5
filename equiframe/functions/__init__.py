"""Column-level building blocks: parsing, shaping, labelling and hashing."""
