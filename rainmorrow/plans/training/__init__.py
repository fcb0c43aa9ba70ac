"""Training jobs for individual networks, the full model and experiments."""
