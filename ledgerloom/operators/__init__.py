"""DataFrame operators that Spark lacks, or whose standard form fails on heavily skewed keys."""
