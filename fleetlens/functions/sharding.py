"""Hash-based assignment of keys to shards."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, lit, md5, size, substring

from fleetlens.functions.columns import as_column, bind


def _key_hash(key: Column | str) -> Column:
    return md5(as_column(key).cast("string"))


def assign_node_by_hash_ring(
    key: Column | str, nodes: Sequence[str], points_per_node: int = 3
) -> Column:
    """Assign a key to the node with the next ring point above its MD5 (consistent hashing).

    Adding or removing a node only remaps the keys adjacent to its points. Equal-length hex digests
    sort in the same order as the 128-bit integers they encode.
    """
    ring = sorted(
        (hashlib.md5(f"{node}-{i}".encode()).hexdigest(), node)
        for node in nodes
        for i in range(points_per_node)
    )
    points, owners = (lit(list(values)) for values in zip(*ring, strict=True))

    def find_node(digest: Column) -> Column:
        return owners[size(F.filter(points, lambda point: point <= digest)) % len(ring)]

    return bind(_key_hash(key), find_node)


def assign_node_by_modulo(key: Column | str, nodes: Sequence[str]) -> Column:
    """Assign a key to node ``MD5(key) mod N``. Balanced, but changing N remaps most keys."""

    def find_node(digest: Column) -> Column:
        remainder = lit(0).cast("bigint")
        for start in range(1, 33, 8):
            chunk = conv(substring(digest, start, 8), 16, 10).cast("bigint")
            remainder = (remainder * 2**32 + chunk) % len(nodes)
        return lit(list(nodes))[remainder.cast("int")]

    return bind(_key_hash(key), find_node)
