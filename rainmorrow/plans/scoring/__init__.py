"""Jobs that score data with a saved model and monitor its inputs and outputs."""
