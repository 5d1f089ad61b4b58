"""Column functions for score vectors, CSV records, seeded randomness and tensors."""
