"""Exact and approximate nearest-neighbour joins, and k-NN classification by voting.

A point is a pair of array columns: ``numbers`` holds its coordinates and ``codes`` holds its one-hot indices.
Either may be empty.
"""

from fitloom.operators.neighbours.metric import (
    EUCLIDEAN,
    MANHATTAN,
    Metric,
    pair_distances,
)
from fitloom.operators.neighbours.search import NeighbourIndex, Neighbours, Queries
from fitloom.operators.neighbours.voting import (
    majority_vote,
    plurality_vote,
    vote_rates,
)

__all__ = [
    "EUCLIDEAN",
    "MANHATTAN",
    "Metric",
    "NeighbourIndex",
    "Neighbours",
    "Queries",
    "majority_vote",
    "pair_distances",
    "plurality_vote",
    "vote_rates",
]
