"""Queries over the on-time star. Each takes DataFrames and returns a DataFrame.

Modules group the queries by subject: delays, routes, cancellations, network
and geography, raw-line jobs, data quality, corrections, aircraft rotations,
route graphs, sketches and models.
"""
