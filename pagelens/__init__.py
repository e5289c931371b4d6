"""pagelens: Spark jobs for wiki traffic and editing statistics.

The package turns raw request logs, refined requests, hourly page views and
database snapshots of a family of wikis into quality checks, traffic and
audience aggregates, editor metrics and privacy-safe published tables.

Layout:

* ``sources``   -- readers of input tables and logs, and sinks that write results.
* ``functions`` -- reusable column expressions and DataFrame helpers
  (host parsing, header maps, entropy, tie-safe top lists, skew-safe
  running positions).
* ``operators`` -- the jobs themselves, as functions from DataFrames to a DataFrame.
* ``plans``     -- runnable jobs that read the input tables from a folder and
  wire operators together, each taking ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming versions of the landing and live jobs.
"""

__version__ = "0.1.0"
