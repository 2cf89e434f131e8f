"""Customer churn prediction from support chat logs."""
