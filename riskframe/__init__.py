"""riskframe: credit-card account analytics as composable Spark DataFrame jobs.

The package is organised by role:

* ``functions`` - column expressions (typing of feed text, limit bands, row totals, rates).
* ``operators`` - DataFrame-to-DataFrame steps (cleansing, reports, ordering, history, model).
* ``sources`` - reading and writing tables, CSV feeds, chunked exports and catalog tables.
* ``streaming`` - Structured Streaming jobs over a directory of arriving feed files.
* ``plans`` - end-to-end jobs that read the account tables from a data folder.

No function creates a session or changes its configuration; the caller owns the session.
"""

__version__ = "0.1.0"
