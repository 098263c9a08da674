"""DataFrame -> DataFrame operators: rankings, streaks, profiling, quality checks, type inference."""
