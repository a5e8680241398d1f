"""Marketplace analytics on Spark.

``agora.plans`` holds the analyses (each a function from a
:class:`agora.sources.tables.Marketplace`, or from ``(spark, location)``, to a
lazy DataFrame); ``agora.sources`` reads, validates, publishes and exports
tables; ``agora.streaming`` keeps running figures over arriving rows;
``agora.operators`` and ``agora.functions`` are the distributed building
blocks and column expressions they share.
"""
