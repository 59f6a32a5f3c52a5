"""Load messy business trip files into tables with change history on Apache Spark."""

__version__ = "0.2.0"
