"""Human review of predictions and the feedback loop into training."""
