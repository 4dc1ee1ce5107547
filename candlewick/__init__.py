"""Equity price, financial statement and price direction analytics on Apache Spark.

Each layer depends only on those listed before it:

- ``functions``: column expressions.
- ``operators``: DataFrame transformations.
- ``sources``: file and table readers and writers.
- ``models``: the random forest direction classifier and related models.
- ``jobs`` and ``streaming``: entry points that take input and output locations.
- ``plans``: predefined queries over a folder of market tables.
"""

__version__ = "0.1.0"
