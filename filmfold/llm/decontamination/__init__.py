"""Detect benchmark contamination in a training corpus using suffix arrays."""
