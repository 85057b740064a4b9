"""keycount: count distinct keys and key frequencies on Spark, exactly or approximately.

The package is organised by role:

* ``functions``  - column expressions (hashes, HyperLogLog ranks, the e-mail grammar, sketch keys)
* ``sources``    - table and CSV readers/writers, seeded generators of uniform and skewed tables
* ``operators``  - DataFrame operators: exact counts, frequencies, sketches, classic registers,
                   in-flight metrics, address filters, de-duplication
* ``plans``      - whole jobs over a folder of tables, each a function of ``(spark, tables_dir)``
* ``streaming``  - Structured Streaming jobs over an activity stream

Every operator returns a lazy DataFrame or Column; the only actions are the ones a job needs to
write its output or read an in-flight metric.
"""

__version__ = "0.1.0"
