"""DataFrame-to-DataFrame operators: quantiles, cleaning, daily series and profiles."""
