"""Models trained on the catalog and votes, each with an evaluation metric."""
