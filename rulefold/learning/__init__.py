"""Machine learning for family and class suggestions, record linkage and outlier detection."""
