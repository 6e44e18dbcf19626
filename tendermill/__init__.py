"""Public-procurement analytics on Spark: from gazette packages to scored opportunities."""

__version__ = "0.1.0"
