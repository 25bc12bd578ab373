"""End-to-end jobs: backtests, model comparison, profiling, publishing."""
