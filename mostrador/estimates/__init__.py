"""Fast approximate aggregations for dashboard tiles, using fixed-size, mergeable sketches."""
