"""News-tone analytics for a stock index, built on Apache Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and
``sources`` contains readers and persisted tables. The jobs built on them are in ``plans`` (daily
outputs), ``analytics`` (historical analyses), ``models`` (trained models) and ``streaming``
(streaming jobs).
"""

__version__ = "0.1.0"
