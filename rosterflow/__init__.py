"""rosterflow: monthly enrollment and provider attribution from ACO assignment reports, on Spark.

An accountable care organization receives repeated, overlapping beneficiary assignment
report files.  rosterflow stages those raw report tables, expands each roster into
beneficiary-months, decides which report is authoritative for every month, and attributes
each enrolled month to a practice and clinician.  Every step is a DataFrame transformation,
so Catalyst plans the whole job and it scales out with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
