"""Audits of data quality before and after cleaning, and of the cleaning actions applied."""
