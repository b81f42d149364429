"""Graph analyses: pages linked by visitor transitions, and accounts linked by shared sessions."""
