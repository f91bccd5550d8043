"""Column-level helpers.  Every helper returns a native Spark ``Column``."""
