"""Training, scoring and evaluation of recommendation models."""
