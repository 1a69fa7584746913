"""Risk model parameters, storage and fitting."""
