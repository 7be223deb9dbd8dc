"""paylake: Spark jobs for a mobile wallet's payments, transfers, sessions and merchant profiles.

Layout:

* ``sources``   -- reading the raw tables with declared schemas, the merchant collection
                   stored as Parquet files, and the raw JSON merchant feed.
* ``functions`` -- column expressions shared by many jobs (validity, amount band, fee, ...).
* ``operators`` -- DataFrame -> DataFrame transformations: reports, sessions, ledger, graph.
* ``plans``     -- runnable jobs that take a session and a folder of tables, read the
                   inputs, call operators and, where the job stores layers, write them.
* ``streaming`` -- Structured Streaming versions of the payment, session and ring jobs.
"""

__version__ = "0.1.0"
