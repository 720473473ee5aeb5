"""loanlens: loan-default analytics on Spark.

Profiles applicant data, rolls multi-table borrowing and repayment histories
into one feature row per applicant, trains and evaluates default models with
Spark MLlib, chooses decision thresholds, and scores applicants in batches or
streams with risk bands, reason codes and feature attributions.
"""

__version__ = "0.1.0"
