"""dockwatch: Spark jobs for docked-bike networks and the weather around them.

The package decodes landed forecast and station feeds, derives demand,
occupancy and availability signals, gates every station run on quality,
keeps history in partitioned Parquet through idempotent merges and answers
operational questions over that history.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work scales with the cluster.

Sub-packages:

* ``sources``   - reading landed payloads and stored tables with declared schemas
* ``functions`` - reusable column expressions (rounding, coercion, time, geometry)
* ``operators`` - DataFrame-to-DataFrame transforms, checks, merges and analytics
* ``plans``     - whole jobs over a folder of tables: ETL runs, marts, replay, audit
* ``streaming`` - Structured Streaming ingestion that keeps its state in tables
"""

__version__ = "0.1.0"
