"""tally: Spark jobs that turn raw public-registry extracts into count reports.

Two workloads live here:

* coverage - health-plan beneficiary extracts are cleaned, aged, banded and
  counted per sex and macro-region (plus ingest, quality and population jobs);
* stations - stored result pages of a fuel-station search form are parsed and
  turned into station counts per state, city and brand.

Every job is a plain function over DataFrames; ``tally.jobs`` binds them to a
folder of Parquet tables and ``python -m tally`` runs them from the shell.
"""

__version__ = "0.1.0"
