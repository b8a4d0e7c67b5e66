"""tarmac: ride bookings from landing files and a message topic to a star schema, on Spark.

Layers follow the medallion layout: bronze keeps what landed, silver stages and
enriches rides into one wide table, gold holds type 1 and type 2 dimensions and
the ride fact. Every step is a DataFrame function that runs the same on a batch
or a stream where Spark allows it.
"""

__all__ = ["schema", "session"]
