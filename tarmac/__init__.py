"""tarmac: airport flight analytics and departure-delay prediction on Spark.

The library turns nested flight-status feed responses into typed flight
tables, keeps a clean movement history, links every departure to the
inbound flight that feeds it, profiles traffic and punctuality, fits
delay models with MLlib, scores upcoming departures under assumed inbound
delays and tracks prediction quality over time.

Operators are plain ``DataFrame -> DataFrame`` functions in
``tarmac.operators``; ``tarmac.sources`` reads and writes tables;
``tarmac.plans`` holds table-level jobs taking ``(spark, data_dir)``;
``tarmac.streaming`` holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
