"""Model evaluation and decision threshold selection over logs of scored cases."""
