"""Batch jobs that load the logs, maintain the staging tables and publish the results."""
