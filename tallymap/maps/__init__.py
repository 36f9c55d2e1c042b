"""County map data, precomputed for every filter combination."""
