"""Retail price tracking and analytics on Apache Spark.

``functions``  column expressions: money, text and calendar rules
``operators``  DataFrame transformations
``models``     models for categorization, forecasting, segmentation and product matching
``sources``    Parquet tables, the price store and relational databases
``jobs``       batch jobs that load the store or publish a report
``streaming``  streaming jobs that update tables incrementally
``plans``      named queries, each taking a Spark session and a table directory
"""

__version__ = "0.1.0"
