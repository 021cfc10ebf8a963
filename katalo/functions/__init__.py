"""Column functions: splitting, trimming, parsing, scrubbing and segmenting text."""
