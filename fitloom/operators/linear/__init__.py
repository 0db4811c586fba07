"""Least-squares and ridge regression, fitted in a single pass over the data."""

from fitloom.operators.linear.products import add_products, cross_products
from fitloom.operators.linear.regression import LogTargetRegression, extreme_weights
from fitloom.operators.linear.solvers import LinearFits, solve

__all__ = [
    "LinearFits",
    "LogTargetRegression",
    "add_products",
    "cross_products",
    "extreme_weights",
    "solve",
]
