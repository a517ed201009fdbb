"""Spark-native analytics for a peer-to-peer car-rental business.

Three families of jobs, all written against DataFrames, Spark SQL functions,
Spark ML persistence and Structured Streaming:

* delay analytics: late returns, the booking conflicts they cause, and the
  minimum-gap policy that removes most conflicts for the fewest blocked rentals;
* price modelling: profile and clean the car listings, encode, split and scale
  them, fit and compare regressors, tune, save and reload a model package;
* price scoring: validate JSON scoring calls and price their feature vectors in
  batch or continuously on a stream.
"""

__all__ = ["session"]
