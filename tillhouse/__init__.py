"""Tillhouse: load, validate, federate and report on a retail star schema with Apache Spark."""

__version__ = "0.1.0"
