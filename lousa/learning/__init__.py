"""Machine learning models trained on census data with Spark aggregations and MLlib."""
