"""Load, clean, validate and analyse the monthly dumps of the Brazilian company registry on Spark."""

__version__ = "0.1.0"
