"""Batch jobs over the loan book, loan applications and scores from previous runs."""
