"""Read and write web archives (WARC 1.1) as tables of record chunks."""
