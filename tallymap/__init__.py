"""Election turnout by county and demographic group, built, audited and mapped with Apache Spark."""

__version__ = "0.1.0"
