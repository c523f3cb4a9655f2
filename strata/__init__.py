"""strata: a Spark-native raw-to-warehouse engine.

Turns delivered JSON Lines exports into warehouse tables with full
slowly-changing-dimension (Type 2) history.  Every step is a DataFrame
transformation; file and table I/O happens only at the edges
(:mod:`strata.sources`).

Layout
------
``functions``  scalar Column expressions (email domain, file version, rounding, ...)
``operators``  DataFrame -> DataFrame steps (transforms, quality, schema, SCD2, history)
``sources``    readers and writers (tables, JSON Lines, CSV, ledger, snapshots, session catalog)
``plans``      job-spec driven compositions (the customer and web-shop jobs, reports)
``streaming``  Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
