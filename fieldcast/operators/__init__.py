"""DataFrame operators: panel reshaping and joins, summaries, quantiles, correlations,
positions and splits, supervised framing, scaling and metrics."""
