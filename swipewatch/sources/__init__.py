"""Data sources and sinks: tables, CSV files, Kafka topics and the stores maintained by jobs."""
