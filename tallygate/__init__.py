"""Governed sales KPIs on Spark.

Builds validated, reconciled and access-controlled KPI tables from raw daily sales.

``functions``   column expressions: exact ratios, labels, trimming, calendar keys
``sources``     Parquet and CSV input, and persisted output tables
``operators``   DataFrame transformations
``estimators``  statistics and models fitted on the sales history
``refresh``     the two data quality gates and the publish step
``streaming``   Structured Streaming queries over incoming deliveries and requests
``plans``       predefined jobs over a directory of tables
``llm``         optional: filtering, deduplicating and packing text corpora for model training
"""
