"""Loading, reporting and analysis of a web shop's page-view and transaction logs on Spark."""

__version__ = "0.1.0"
