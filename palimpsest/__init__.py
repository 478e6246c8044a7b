"""Point-in-time analytics on Spark for statistics that are revised after publication."""

__version__ = "0.1.0"
