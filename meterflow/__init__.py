"""meterflow: Spark jobs for fifteen-minute electricity-meter readings.

The package cleans raw interval readings (timestamp parsing, glitch removal,
exact median imputation and 99th-percentile capping), reports data quality,
computes usage, CO2 and power-factor KPIs, publishes a typed warehouse table
and BI exports, ingests landed CSV export files, merges resent readings, and
trains and evaluates a load-type classifier with MLlib.  Everything runs as
DataFrame / SQL / MLlib plans so that it scales out on a cluster.

Layout:
    functions/  column expressions (time parsing, calendar, rounding)
    sources/    readers and writers (parquet tables, CSV, landed files, warehouse)
    operators/  DataFrame -> DataFrame building blocks (cleaning, KPIs, ...)
    plans/      named jobs taking (spark, data_dir) that wire sources to operators
    streaming/  Structured Streaming versions of the cleaning and merge jobs
"""

__version__ = "0.1.0"
