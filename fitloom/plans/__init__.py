"""Query plan utilities that let operators scale: checkpoints, lookup joins and running totals."""
