"""DataFrame operators that Spark lacks or cannot parallelise beyond one task per key."""
