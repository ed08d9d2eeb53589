"""tidemart: a Spark-native real-time e-commerce warehouse.

The package turns a mobile app's raw log topic and a shop database's change log into
typed event streams, current dimension tables, daily active device (DAU) tables and a
wide order table, and answers the warehouse's reports over them.

Layout:

* ``functions``  - column expressions (lenient JSON numbers, UTC day and hour, tokens).
* ``sources``    - batch and streaming readers for the raw tables.
* ``operators``  - pure ``DataFrame -> DataFrame`` steps shared by batch and streaming.
* ``streaming``  - restartable Structured Streaming jobs and replay-safe table sinks.
* ``plans``      - ready-made queries over a warehouse folder, one function per report.
"""

__version__ = "0.1.0"
