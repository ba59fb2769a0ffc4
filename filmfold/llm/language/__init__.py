"""Language identification from character n-grams."""
