"""Shingling, MinHash signatures and pairwise document comparison within a bounded-size tile."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, array_remove, floor, zip_with

from fleetlens.llm.batches import map_texts

Sizes = TypeVar("Sizes", Column, np.ndarray)

_SKETCH_SCHEMA = "n_shingles bigint, set_key binary, signature array<bigint>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashSimilarity:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    forms a single shingle. Shingles are stored as 64-bit hashes.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-6

    @cached_property
    def min_matches(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair.

        Chosen so that the false negative rate at the similarity threshold is at most
        ``miss_chance``, but never less than one match.
        """
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(
            1, sum(probability <= self.miss_chance for probability in binomial_cdf)
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        seeds = [
            xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(self.coordinates)
        ]
        return np.array(seeds, np.uint64).view(np.int64)[:, None]

    def _shingles(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        n_shingles = max(len(words) - self.shingle_words + 1, 1)
        shingles = hashes[:n_shingles]
        for offset in range(1, min(self.shingle_words, len(words))):
            mixed = (shingles ^ (shingles >> np.uint64(29))) * _HASH_MULTIPLIER
            shingles = mixed + hashes[offset : offset + n_shingles]
        sorted_hashes = np.sort(shingles.view(np.int64))
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def _sketch(self, text: str) -> dict:
        shingles = self._shingles(text)
        signature = np.full(self.coordinates, np.iinfo(np.int64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(signature, permuted.min(axis=1), out=signature)
        return {
            "n_shingles": len(shingles),
            "set_key": xxhash.xxh3_128_digest(shingles),
            "signature": signature,
            "shingles": shingles,
        }

    def sketch(self, text: Column, with_shingles: bool = False) -> Column:
        """Return a struct of ``n_shingles``, ``set_key`` (shingle set digest) and ``signature``."""
        return map_texts(
            text,
            self._sketch,
            _SKETCH_SCHEMA + ", shingles array<bigint>" * with_shingles,
        )

    def is_close(self, intersection_size: Sizes, size_sum: Sizes) -> Sizes:
        """Check the Jaccard threshold, given the intersection size and the sum of both set sizes."""
        return (
            100 + self.min_percent
        ) * intersection_size >= self.min_percent * size_sum

    def largest_partner(self, intersection_size: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match one of ``size`` with this intersection."""
        return (
            floor((100 + self.min_percent) * intersection_size / self.min_percent)
            - size
        )

    def links(self, left: Column, right: Column) -> Column:
        """Check that two sketches have enough MinHash collisions, then verify on full shingle sets."""
        collisions = zip_with(
            left["signature"], right["signature"], lambda a, b: a == b
        )
        intersection_size = F.size(
            array_intersect(left["shingles"], right["shingles"])
        ).cast("bigint")
        meets_threshold = self.is_close(
            intersection_size, left["n_shingles"] + right["n_shingles"]
        )
        return (
            F.size(array_remove(collisions, False)) >= self.min_matches
        ) & meets_threshold

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges ``(a, b)`` that connect a tile's probes to their matching targets.

        Each row has a sketch, ``is_probe``, ``is_target`` and ``group``, the ID of a document known
        to be in the same connected component. Targets already connected to a probe are skipped.
        Each merged group gets one edge, to the smallest group ID in its component.
        """
        initial_groups, sizes, is_probe, is_target = (
            tile[name].to_numpy()
            for name in ("group", "n_shingles", "is_probe", "is_target")
        )
        signatures, shingles = (
            tile[name].combine_chunks().flatten().to_numpy()
            for name in ("signature", "shingles")
        )
        signatures = signatures.reshape(len(sizes), -1)
        vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
        offsets = sizes.cumsum() - sizes
        groups = initial_groups.copy()
        for probe in np.flatnonzero(is_probe):
            candidates = np.flatnonzero(is_target & (groups != groups[probe]))
            collisions = (signatures[candidates] == signatures[probe]).sum(axis=1)
            candidates = candidates[collisions >= self.min_matches]
            if not len(candidates):
                continue
            in_probe = np.zeros(len(vocabulary), bool)
            in_probe[shingle_ids[offsets[probe] : offsets[probe] + sizes[probe]]] = True
            overlaps = np.add.reduceat(in_probe[shingle_ids], offsets, dtype=np.int64)[
                candidates
            ]
            groups_to_merge = groups[
                [
                    probe,
                    *candidates[
                        self.is_close(overlaps, sizes[candidates] + sizes[probe])
                    ],
                ]
            ]
            groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
        edges = np.unique([initial_groups, groups], axis=1)
        return pa.table(list(edges[:, edges[0] != edges[1]]), names=["a", "b"])
