"""Trees stored as adjacency lists, with the columns `pool_id`, `node_id` and `parent_id`."""

from oddwood.hierarchies.folds import TreeRule, fold_upward
from oddwood.hierarchies.trees import fold_by_level, locate, sum_upward, tree_stats

__all__ = [
    "TreeRule",
    "fold_by_level",
    "fold_upward",
    "locate",
    "sum_upward",
    "tree_stats",
]
