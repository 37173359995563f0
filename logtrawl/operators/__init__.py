"""DataFrame-to-DataFrame steps: parse, store, catalog, search, index, triage, diagnosis, embedders."""
