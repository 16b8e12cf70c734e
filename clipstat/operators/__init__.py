"""DataFrame operators: checks, summaries, engagement, distributions, trend."""
