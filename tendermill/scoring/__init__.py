"""IT lot scoring: features, buyer affinity, the competition model and expected value."""
