"""Training, persistence and validation of finishing-position models."""
