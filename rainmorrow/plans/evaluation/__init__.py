"""Jobs that evaluate a saved model on labelled historical data."""
