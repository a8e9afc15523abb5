"""quarry: text, log and wide-column table jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``quarry.functions`` -- column expressions (tokenizers, strict parsers, hashes).
* ``quarry.sources``   -- table, text and file-tree readers and writers.
* ``quarry.operators`` -- DataFrame-to-DataFrame operators (counts, rankings,
  traffic totals, wide-column cell operations, sketches).
* ``quarry.plans``     -- end-to-end jobs over a folder of input tables; each
  takes ``(spark, data_dir)`` and returns a DataFrame.
* ``quarry.streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
