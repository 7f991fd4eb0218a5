"""larkspur: an hourly feature job and its blue/green publisher, written for Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and ``Column -> Column``
functions (``larkspur.operators``, ``larkspur.functions``), readers and writers for the
source table, the snapshot queues, the serving tables and the alias registry
(``larkspur.sources``, ``larkspur.sinks``), runnable jobs over a folder of input tables
(``larkspur.plans``) and Structured Streaming variants of them (``larkspur.streaming``).
"""

__version__ = "0.1.0"
