"""Customer segmentation, market basket analysis and product recommendations on Apache Spark."""

__version__ = "0.1.0"
