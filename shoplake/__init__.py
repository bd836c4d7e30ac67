"""Spark jobs for online-shop event data.

Validates order, shipment and page-view events against their contracts,
routes rejects to a dead-letter topic, lands topic streams in an
hour-partitioned lake, audits the lake with declarative quality suites, and
computes sales, customer, device and carrier reports and pipeline health
metrics, all as DataFrame plans.
"""
