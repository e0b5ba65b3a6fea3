"""DataFrame -> DataFrame operators of the loan-risk pipeline."""
