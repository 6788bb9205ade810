"""crashlens: cleaning and analysis of road-injury records on Apache Spark.

Subpackages:

* ``functions``: column expressions (text parsing, exactly rounded rates).
* ``sources``: declared schemas, typed readers and writers.
* ``operators``: generic DataFrame operators (cleaning, skew-aware joins, profiles,
  rankings, data-quality checks).
* ``plans``: the road-injury jobs built from them (cleaning, facts, reports,
  audits, feed views, the silver and gold layers).
* ``streaming``: running aggregates over delivered feed files.
* ``runs``: ready-to-run jobs taking a session and a folder of tables.
"""

__version__ = "0.1.0"
