"""Event analytics on Spark: clickstream, web-log, ad-click, marketing, login and payment jobs.

The package is a set of ``DataFrame -> DataFrame`` operators (``eventide.operators``), parsers and
connectors (``eventide.sources``), column expressions (``eventide.functions``), ready-made jobs that
read the raw tables (``eventide.plans``) and their Structured Streaming forms (``eventide.streaming``).
"""

__version__ = "0.1.0"
