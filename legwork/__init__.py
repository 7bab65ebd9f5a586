"""Travel-record analytics on PySpark: passenger routes, flight frequency and co-travellers."""

__version__ = "0.1.0"
