"""Spark jobs for application logs: parse, store, index, search, triage, diagnose.

Subpackages:

* ``sources``: input tables, uploaded files and the shared working folder;
* ``functions``: column expressions, parser rules, the search block kernel;
* ``operators``: DataFrame-to-DataFrame steps (parse, store, catalog, search,
  triage, diagnosis, embedders);
* ``streaming``: the feed ingest, running counts, burst windows and index
  refresh streams;
* ``plans``: jobs wired to a folder of input tables, as ``(spark, tables_dir)``.
"""
