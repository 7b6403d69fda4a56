"""posada: hotel and restaurant analytics on Spark.

The package loads a hotel chain's raw data (client documents, a reservation
text export, a reservation message topic, menu and dish catalogues, menu-dish
edges and small hotel, staff, room and restaurant lists) into typed tables and
answers business questions about them with DataFrame plans.

Layout:

* ``sources``   -- readers for files, tables, the reservation export, JDBC and documents
* ``sinks``     -- writers for the lake and the warehouse
* ``functions`` -- column expressions (strict parsing, label extraction, JSON codecs)
* ``operators`` -- generic DataFrame operators (cogroup, subtract, describe, components, ...)
* ``plans``     -- loaders, business analyses and lake jobs
* ``streaming`` -- publishers and Structured Streaming jobs
"""

__all__ = ["session", "schemas"]
