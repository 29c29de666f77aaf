"""Analyses beyond the standard reports: cost, tool behaviour, adoption and feed data quality."""
