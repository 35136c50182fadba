"""Reports on data loads, company history and the market."""
