"""Feed-agnostic DataFrame transformations. None of them writes outside scratch space."""
