"""Customer analytics: master data, first purchases, lifecycle metrics and networks."""
