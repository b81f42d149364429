"""Results that are updated with each batch of new rows instead of being recomputed."""
