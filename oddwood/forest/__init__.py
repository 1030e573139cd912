"""Isolation forests: fitting, storing, scoring and explaining.

Inputs must have a numeric array column named `features`. A row is valid if the array length matches
the forest's feature count and all values are finite. Invalid rows are excluded from training and
get a null score.

Fitted forests are represented as a *model table* with one row per node:

- `forest_name`, and the forest's `num_rows`, `sample_size` and `num_features`;
- `tree_no` and `node_no`, where the root is 1 and node i has children 2i and 2i + 1;
- `split_column` and `split_value`, null for leaves: smaller values go left, all others right;
- `n_rows`, the number of sampled rows that reached the node.
"""

from oddwood.forest.model import Forest
from oddwood.forest.settings import STANDARD, WHOLE_NUMBER, ForestSettings
from oddwood.forest.storage import load_forest, read_models, save_models
from oddwood.forest.training import fit_forest, fit_model

__all__ = [
    "STANDARD",
    "WHOLE_NUMBER",
    "Forest",
    "ForestSettings",
    "fit_forest",
    "fit_model",
    "load_forest",
    "read_models",
    "save_models",
]
