"""Sketches, samples, weights and statistical models of turnout."""
