"""Samples, sketches and fitted models."""
