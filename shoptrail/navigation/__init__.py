"""How visitors move through the shop: transitions, engagement and frequent patterns."""
