"""tallyline: filtered counts and year-aligned statistics on Spark.

The package reads raw yearly social statistics (name counts, incident
reports, a product taxonomy, crime, poverty and economic series), validates
and types them, counts records by category, lines up series by jurisdiction
and year, and writes typed tables or sorted tab-separated reports.

Layout:

* ``sources``   -- declared schemas, table and text readers, report and table writers
* ``functions`` -- Column expressions: strict parsers, folding, labels, rendering
* ``operators`` -- reusable DataFrame operators: filters, counts, joins, audits,
  latest-per-key, top-k, connected components
* ``plans``     -- the jobs, each a function ``(spark, tables_dir, ...) -> DataFrame``
* ``streaming`` -- Structured Streaming and incremental versions of the jobs

Everything is expressed with built-in DataFrame operations so Catalyst can
push filters into scans, prune columns and aggregate partially before each
shuffle.  Python runs only inside a few Arrow-batched helpers (Unicode
normalisation of distinct names).
"""

__version__ = "0.1.0"
