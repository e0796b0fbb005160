"""sparkfolio: business analytics on Apache Spark.

Three layers, each a plain PySpark DataFrame program:

* ``sparkfolio.functions`` - column expressions (exact rounding, period
  truncation, keyword tests, percent parsing) that stay inside Spark's
  code-generated JVM path.
* ``sparkfolio.operators`` - reusable analytic operators over any DataFrame:
  period growth, retention, cohorts, histograms, exact and approximate
  percentiles, leaderboards, data-quality checks, heavy hitters.
* ``sparkfolio.plans`` - named analyses for the delivery, retail, games,
  businesses, Olympics, unicorn, part-sales and carbon domains, plus the whole
  load-compute-store jobs; ``sparkfolio.streaming`` keeps some of them current
  over an arriving stream.

``sparkfolio.sources`` holds the declared schemas, the typed readers and the
idempotent table store.
"""

__version__ = "0.1.0"
