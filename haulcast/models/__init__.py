"""Training, storing, evaluating and explaining the failure models."""
