"""Query patterns that stay parallel when data is skewed toward one partition, key or directory."""
