"""vitrine: product-catalog analytics and content-based recommendations on Spark.

The library turns an entity-attribute-value shop catalog and its row-change stream into
product documents, keeps replicas and the document view current, learns document vectors
and answers full-text and similar-product questions in bulk. Every operator is a function
from DataFrames to DataFrames; the ``plans`` package wires them to tables on disk.
"""

__version__ = "0.1.0"
