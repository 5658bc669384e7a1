"""Models that impute or estimate values missing from the input data."""
