"""taxilens: fleet trip analytics on Spark DataFrames.

Turns raw CSV trip exports into a typed trips table and reports tolls per
period, quarterly income, payment popularity, hot spots, likely
cancellations and fare per block of miles.  Every report is a function from
DataFrame to DataFrame so that Catalyst plans the whole job.
"""

__all__ = ["session", "schema"]
