"""Data sources and sinks: input files, the warehouse and the Spark catalog."""
