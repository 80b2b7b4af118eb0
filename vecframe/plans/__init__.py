"""Named jobs: each is a function ``(spark, tables_folder) -> DataFrame``.

A job reads the Parquet tables it needs from ``<tables_folder>/<table>.parquet`` and
returns a lazy DataFrame; jobs that must persist a result write it below the shared
folder named by ``spark.checkpoint.dir`` first and return the table read back.

Modules: ``orders`` (order revenue fits), ``purchases`` (latest versions, validation,
spend reports, SQL access), ``members`` (member tidying, activity and spend),
``bodies`` (volumes and the CSV round trip), ``people`` (people and student files),
``studies`` (multivariate study files), ``pairs`` (``x y`` files: exact and
gradient-descent fits), ``labeled`` (``label,features`` files), ``embeddings``
(per-row vectors). Reference SQL for DuckDB sits beside the jobs as module constants.
"""
