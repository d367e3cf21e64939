"""Epidemiological analyses: curves, outbreaks, mortality and reporting delays."""
