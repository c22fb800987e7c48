"""cabmart: taxi-trip ELT and analytics as Spark jobs.

Trips are paged out of an open-data API, landed as CSV batches, loaded into a
typed raw table, modelled as a star schema (a taxi dimension and a trip fact),
summarised into two daily marts and reported on.  Every stage is a
``DataFrame -> DataFrame`` function or a Spark job over paths given by the
caller; nothing is collected to the driver except cursors and small configs.
"""

__version__ = "0.1.0"
