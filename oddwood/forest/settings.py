"""Forest hyperparameters and the two profiles for computing path lengths."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddwood.functions.draws import DEFAULT_SEED
from oddwood.functions.isolation import (
    bit_length,
    expected_depth,
    integer_expected_depth,
)

DEFAULT_NAME = "main"
MIN_TRAINING_ROWS = 3

# A tree's sample must fit in a single task. `grow_whole_tree` has no such limit.
MAX_SAMPLE_VALUES = 2**24


class Profile(ABC):
    """An algorithm variant that defines sampling, depth limits and path length scoring."""

    name: str
    trees_share_a_sample: bool

    @abstractmethod
    def max_depth(self, num_rows: Column, requested_size: Column) -> Column:
        """Return the maximum tree depth."""

    @abstractmethod
    def max_nodes(self, requested_size: int) -> int:
        """Return the number of nodes in a perfect binary tree of the maximum depth."""

    @abstractmethod
    def leaf_credit(self, leaf_size: Column) -> Column:
        """Return the path length adjustment for the unbuilt subtree below a leaf."""

    @abstractmethod
    def typical_path(self, num_rows: Column, sample_size: Column) -> Column:
        """Return the path length that corresponds to a score of 0.5."""


class _StandardProfile(Profile):
    """The isolation forest algorithm as published."""

    name = "standard"
    trees_share_a_sample = False

    def max_depth(self, num_rows: Column, requested_size: Column) -> Column:
        return bit_length(F.least(num_rows, requested_size) - 1)

    def max_nodes(self, requested_size: int) -> int:
        return 2 ** ((requested_size - 1).bit_length() + 1) - 1

    def leaf_credit(self, leaf_size: Column) -> Column:
        return expected_depth(leaf_size)

    def typical_path(self, num_rows: Column, sample_size: Column) -> Column:
        return expected_depth(sample_size)


class _WholeNumberProfile(Profile):
    """A variant with shallow trees, one shared sample and integer path lengths.

    Scores are normalized using the training table's row count, so they increase with table size
    and are not comparable across forests.
    """

    name = "whole_number"
    trees_share_a_sample = True

    def max_depth(self, num_rows: Column, requested_size: Column) -> Column:
        return F.ceil(F.ln(requested_size))

    def max_nodes(self, requested_size: int) -> int:
        return 2 ** (math.ceil(math.log(requested_size)) + 1) - 1

    def leaf_credit(self, leaf_size: Column) -> Column:
        return F.coalesce(integer_expected_depth(leaf_size), F.lit(1))

    def typical_path(self, num_rows: Column, sample_size: Column) -> Column:
        return integer_expected_depth(num_rows)


STANDARD = _StandardProfile()
WHOLE_NUMBER = _WholeNumberProfile()
PROFILES = {profile.name: profile for profile in (STANDARD, WHOLE_NUMBER)}


@dataclass(frozen=True)
class ForestSettings:
    """Training hyperparameters. Fitting is deterministic for the same settings and rows."""

    num_features: int
    num_trees: int = 100
    sample_size: int = 256
    seed: int = DEFAULT_SEED
    profile: Profile = STANDARD

    def __post_init__(self) -> None:
        if self.num_features < 1 or self.num_trees < 1 or self.sample_size < 2:
            raise ValueError(
                "a forest needs a feature, a tree and a sample size of 2 or more"
            )
        if self.sample_size * self.num_features > MAX_SAMPLE_VALUES:
            raise ValueError(
                "a sample this large does not fit one task; use grow_whole_tree"
            )
