"""spindle: web access-log analytics, labeled-point regression and multi-market
price forecasting as Spark DataFrame jobs.

Subpackages:

* ``sources``   readers for raw log lines, labeled-point lines, price records,
                text-file folders and CSV folders, all with explicit schemas.
* ``functions`` Column expressions: log field extraction, number validation,
                week dates, k-grams and small array arithmetic.
* ``operators`` DataFrame -> DataFrame operators (reports, sequences, splits,
                regression fits, time-series windows, the recurrent model).
* ``plans``     End-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` Structured Streaming versions of the ingest and running reports.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
