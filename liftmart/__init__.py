"""liftmart: marketing analytics on Spark.

Turns orders, payments, reviews, marketing touches, web sessions and experiment
assignments into a per-customer feature mart, reads out A/B tests, estimates
treatment effects by propensity weighting, and trains, saves and serves
conversion and retention models, in batch or as a stream.

Layout:

* ``sources``   reading raw tables, checking them, writing tables and reports
* ``functions`` column expressions: timestamp parsing, whole days, normal tail,
                hash draws, channel names
* ``operators`` DataFrame -> DataFrame building blocks (rollups, labels, arms,
                ordered sequences, quantiles, metrics, effects, encoding)
* ``plans``     end-to-end jobs over a table location (mart, analyze, train,
                score, marketing reports, data cleaning)
* ``streaming`` Structured Streaming jobs (rollups kept current, scoring)
"""

__version__ = "0.1.0"
