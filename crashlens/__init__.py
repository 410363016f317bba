"""crashlens: road-crash record analyses on Spark.

Reads the four crash extracts (units, persons, charges, property damage), and answers the
analysis questions — fatalities, two-wheelers, licence states, casualties by make, leading
groups per body style, alcohol-related ZIP codes, severely damaged insured vehicles and
speeding offences — with Spark's DataFrame API, in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
