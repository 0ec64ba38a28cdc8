"""tallyline: web-visit analytics and payment-ledger jobs on Spark.

Subpackages:

* ``functions`` - column expressions (field splitting, URL host, IPv4
  numbers, statement times and amounts).
* ``sources`` - reading tables, text folders, topics and relational
  sources; writing warehouse tables and keyed snapshot stores.
* ``operators`` - DataFrame-to-DataFrame building blocks (visit parsing,
  geolocation range join, counters, ledger tables, word counts, keyed
  tables, sketches, graph components, recommendations).
* ``plans`` - the named queries and batch jobs, each a function of
  ``(spark, folder)`` that reads the input tables in ``folder``.
* ``streaming`` - Structured Streaming versions of the visit application.
"""

__version__ = "0.1.0"
