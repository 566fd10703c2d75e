"""DataFrame operators: cleaning, roll-ups, series, reports, models."""
