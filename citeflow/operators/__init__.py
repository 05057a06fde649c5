"""DataFrame operators: revision ranking, deduplication and the completeness
report (``ranking``), aggregate analyses (``analytics``), DOI-linked clusters
(``clusters``), near-duplicate search (``similarity``), sketches
(``sketches``) and the descriptor suggestion model (``indexing_model``)."""
