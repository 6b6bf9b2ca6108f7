"""ledgerline: Spark-native ingest, routing and reconciliation jobs.

Three families of jobs, all written as DataFrame plans:

* users     - landed API responses are parsed, validated, upserted into a
              ``usuarios`` table and appended to an ``empresas`` table; four
              business indicators are computed from them.
* payments  - daily payment files are routed by calendar rule to a
              production load (weekdays) or an archive (weekends), in batch
              or with Structured Streaming.
* applications - two copies of one table are reconciled over an id range,
              reporting missing and divergent rows.

``ledgerline.plans`` holds the ready-made jobs, ``ledgerline.operators`` the
reusable DataFrame operators they are built from.
"""

__version__ = "0.1.0"
