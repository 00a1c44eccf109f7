"""Time-series and cross-sectional jobs on cleaned daily and monthly bars."""
