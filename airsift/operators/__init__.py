"""DataFrame to DataFrame operators: cleaning, silver, rollups, increments, checks, reports."""
