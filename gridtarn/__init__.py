"""A PySpark lakehouse for computing grid monitoring data."""
