"""Find near-duplicate embeddings by range search over a sharded graph index with robust pruning."""
