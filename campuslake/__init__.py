"""Campus event analytics on Apache Spark.

The package loads the related tables of a campus event system (events, venues,
organizers, students, tickets, staffing, equipment, feedback and surveys), checks
their keys and business rules as distributed validation jobs, derives event
durations and ticket counts, and builds the event ranking, student profile and
other reports with DataFrame and Spark SQL operations.

Layout:

* ``model``       declared tables, types and rules
* ``sources``     reading tables with their declared schema, text batches
* ``functions``   column expressions and SQL functions
* ``operators``   reusable distributed building blocks (ranking, keys, intervals, graphs)
* ``plans``       the reports, checks and loading jobs
* ``streaming``   Structured Streaming versions of the live reports
* ``jobs``        every job as a function of (spark, table_root)
"""

__all__ = ["model", "jobs"]
