"""Train, save, load and apply loan default models."""
