"""cartlake: Spark jobs for an online shop's event log.

Monthly CSV archives become a typed Parquet lake, the lake is cleaned into a
warehouse table, and reporting tables are built from it. Every job is a plain
function over DataFrames; reading and writing happen at the edges.

Subpackages:

* ``sources``    reading and writing tables, archives, lake and warehouse
* ``functions``  column expressions: labels, exact money, raw-field parsing
* ``operators``  reusable building blocks: cleaning, ordered successors,
                 sessions, baskets, graphs, sketches, models
* ``plans``      the reports and pipelines, one function per output
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       one ``(spark, tables_dir) -> DataFrame`` entry per output
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
