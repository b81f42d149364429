"""Purchase analytics: attribution, funnels, time to purchase and buyer history."""
