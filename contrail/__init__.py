"""contrail: airline on-time analytics as Spark DataFrame jobs.

The library turns the on-time star (one flight fact, carrier, airport and
cancellation-reason dimensions, a raw text form of the fact and a correction
feed) into delay, cancellation, route, network and data-quality results.
Every query is a function of DataFrames that returns a DataFrame, so Catalyst
plans the whole job and nothing is computed until the caller acts.
"""

__version__ = "0.1.0"
