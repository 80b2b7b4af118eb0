"""vecframe: column statistics, vector algebra and least-squares fits as Spark jobs.

Every operator is a plain function over DataFrames or Columns, so it composes with
``df.transform`` and stays lazy until the caller acts. Heavy work (scans, partial
aggregation, shuffles, joins) runs inside Spark; only per-group results that are a
handful of numbers ever meet Python.

Sub-packages:

* ``sources``   -- readers and parsers for the landing tables of text lines, CSV/JSON
  round trips and model storage.
* ``functions`` -- column expressions: strict number parsing, arithmetic, string and
  array (per-row vector) functions, SQL-callable functions.
* ``operators`` -- statistics, whole-column transforms, relational helpers and
  regression (moments, exact and gradient-descent fits, scoring).
* ``plans``     -- the named jobs that read a folder of tables and return a result.
* ``streaming`` -- Structured Streaming jobs over landing folders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
