"""Scalable alternatives to Spark operations that would overload a single task."""
