"""Load marketplace order exports from landed CSV files into a validated star schema and reports."""

__version__ = "0.1.0"
