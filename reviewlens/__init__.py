"""Local-business review analytics on Spark.

The package turns raw business, review, reviewer, check-in and restaurant
tables into the reports, map data, neighbourhood features and closure model
that an analytics team needs, as DataFrame-to-DataFrame operators:

* ``sources``   typed readers and writers (declared schemas, JSON/CSV export)
* ``functions`` column expressions (splitting, tokenising, great-circle distance)
* ``operators`` the reusable DataFrame operators, grouped by subject
* ``plans``     end-to-end jobs: ``job(spark, data_dir) -> DataFrame``
* ``streaming`` Structured Streaming jobs over the review feed
"""

__version__ = "0.1.0"
