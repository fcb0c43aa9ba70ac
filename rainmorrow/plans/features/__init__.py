"""Jobs that impute, encode, scale, split and balance the training data."""
