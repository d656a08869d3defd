"""Daily outputs: gauges, rankings, posts, diagnostics and their underlying tables."""
