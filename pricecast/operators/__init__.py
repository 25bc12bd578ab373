"""DataFrame operators: outliers, features, periods, models, metrics, profiling."""
