"""vitalframe: clinical checkup analytics on Apache Spark.

The library loads patient, checkup and laboratory-reading tables into a raw
layer (keyed merge, full refresh, incremental cursor loads, file exports),
cleans and classifies each measurement into six staging datasets, builds two
per-patient marts (lifetime risk flags and a weighted score over the latest
readings) and validates every layer with declarative data checks.

Everything is expressed as DataFrame operations so that Catalyst plans it and
the work spreads across a cluster.  Classification rules reproduce a fixed
clinical rule set; they are not validated medical guidance.
"""

__version__ = "0.1.0"
