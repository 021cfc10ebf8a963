"""katalo: Spark jobs over catalogue text.

Reads category dumps, commodity dumps, free-text lines and earlier count
files; cleans text with ordered regular-expression skip lists; tokenizes or
segments it (including unspaced Chinese); and produces label and word
frequencies, top-N rankings, per-shop documents, commodity attribute paths and
the quality, hierarchy, streaming and learning jobs built on them.

Every job is a function from DataFrames (or a data directory) to a lazy
DataFrame, planned by Catalyst. Sinks live in :mod:`katalo.sources.sinks`.
"""

__version__ = "0.1.0"
