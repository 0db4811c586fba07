"""Regularized gradient-boosted trees (Chen and Guestrin, 2016) on sparse vectors.

Each tree subsamples rows and features, and fits its splits and leaf values to the gradients after all previous
trees. An initial aggregation drops features with too little weight to form a leaf (`layout`). The remaining data is
binned and partitioned across all cores, using whichever strategy minimizes communication per pass:

- Data-parallel: row blocks accumulate gradient histograms. Spark tree-aggregates narrow histograms, and shuffles
  wide ones by feature so that each task searches its own features for splits (`by_rows`).
- Feature-parallel: each task searches a slice of features without exchanging histograms. This suits wide data with
  few enough rows to broadcast one value per row (`by_features`).

Scheduling a pass can take longer than running it, so each pass also evaluates speculative levels and trees
(`drafts`). These are accepted only once exact gradients confirm them. All sums are exact, so the model matches
standard greedy boosting regardless of the layout and the number of tasks.
"""

from fitloom.operators.boosting.layout import BLOCK_SETTING, HISTOGRAM_SETTING

__all__ = [
    "BLOCK_SETTING",
    "HISTOGRAM_SETTING",
]
