"""ledgerlake: a batch sales-profit job on Apache Spark.

Raw order lines, a customer sheet and a product catalog become customer and
product dimensions, an order-line fact with quarantine tables for suspect
rows, a profit roll-up and profit reports, with data-quality gates between
stages.  Everything is a lazy DataFrame transformation; only sources, sinks
and gates touch storage.
"""

__version__ = "0.1.0"
