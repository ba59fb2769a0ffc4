"""Mixing the sources of a corpus to target weights, in built-in functions alone."""
