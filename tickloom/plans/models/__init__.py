"""Statistical models fitted on the prepared features, returns and curves."""
