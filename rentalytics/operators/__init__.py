"""DataFrame-to-DataFrame operators: delays and the minimum-gap policy,
profiling, quantiles, features, models, the model registry and scoring."""
