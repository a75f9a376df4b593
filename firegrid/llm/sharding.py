"""Even shards by best-fit-decreasing bin packing of indivisible groups.

Rows with equal texts form a group that stays whole.  Groups, largest first,
enter the shard with the least room that still takes them; a balanced tree
holds the shards by their room.  Only large groups are placed one by one.  The
many small ones are first summed into bundles, whose number follows from that of
the shards, so the packing itself does not grow with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firegrid.session import store
from firegrid.sources.tables import read_table


class RoomTree:
    """Shards ordered by the room they have left: an AVL tree of (room, shard)."""

    def __init__(self):
        self.root = None

    @staticmethod
    def _join(left, key, right):
        return left, key, right, 1 + max(left[3] if left else 0, right[3] if right else 0)

    def _balanced(self, left, key, right):
        tall = lambda node: node[3] if node else 0
        if tall(left) > tall(right) + 1:
            if tall(left[0]) < tall(left[2]):
                a, k, b, _ = left[2]
                left = self._join(self._join(left[0], left[1], a), k, b)
            return self._join(left[0], left[1], self._join(left[2], key, right))
        if tall(right) > tall(left) + 1:
            if tall(right[2]) < tall(right[0]):
                a, k, b, _ = right[0]
                right = self._join(a, k, self._join(b, right[1], right[2]))
            return self._join(self._join(left, key, right[0]), right[1], right[2])
        return self._join(left, key, right)

    def add(self, key: tuple[int, int]) -> None:
        def put(node):
            if not node:
                return self._join(None, key, None)
            left, own, right, _ = node
            return self._balanced(put(left), own, right) if key < own else self._balanced(left, own, put(right))

        self.root = put(self.root)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """Take out the shard with the least room of at least ``size``; None if there is none."""
        node, found = self.root, None
        while node:
            found, node = (node[1], node[0]) if node[1][0] >= size else (found, node[2])

        def drop(node, key):
            left, own, right, _ = node
            if key != own:
                return self._balanced(drop(left, key), own, right) if key < own else self._balanced(left, own, drop(right, key))
            if not left or not right:
                return left or right
            least = right
            while least[0]:
                least = least[0]
            return self._balanced(left, least[1], drop(right, least[1]))

        if found:
            self.root = drop(self.root, found)
        return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Shard of each item, with as few shards of ``capacity`` as best fit needs.

    An item larger than the capacity has a shard of its own.
    """
    tree, count, placed = RoomTree(), 0, [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, shard = tree.tightest(sizes[item]) or (max(capacity, sizes[item]), count)
        count = max(count, shard + 1)
        placed[item] = shard
        tree.add((room - sizes[item], shard))
    return placed


def even_shards(sizes: list[int], shards: int) -> list[int]:
    """Shard of each item for the smallest capacity that needs no more than ``shards``."""
    low, high = max([-(-sum(sizes) // shards), *sizes, 1]), 2 * max([sum(sizes), 1])
    while low < high:
        middle = (low + high) // 2
        fits = max(best_fit_decreasing(sizes, middle), default=0) < shards
        low, high = (low, middle) if fits else (middle + 1, high)
    return best_fit_decreasing(sizes, low)


def shard_texts(
    texts: DataFrame,
    shards: int | None = 16,
    capacity: int | None = None,
    key: str = "doc_id",
    text: str = "text",
    bundles: int = 4096,
    rows: int = 5000,
) -> DataFrame:
    """Deal rows to shards of near-equal bytes, or of at most ``capacity`` bytes if that is given.

    A row counts the UTF-8 bytes of its text plus one; null counts as empty.
    Returns ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the row's
    place in its shard, without gaps from 0.  Other columns are left out.  At
    most twice ``bundles`` sizes reach the driver; with a ``capacity``, there are
    at least 16 bundles for each shard, and more if one would not fit a shard.
    Only equal texts that together exceed the capacity get a larger shard.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    measured = store(
        texts.select(
            F.col(key).alias("key"),
            (F.octet_length(value) + F.lit(1)).cast("bigint").alias("size"),
            F.crc32(value).alias("crc"),
            F.xxhash64(value).alias("alike"),
        ),
        "sizes",
    )
    groups = store(measured.groupBy("alike").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "sizes")
    total, count = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if capacity:
        bundles = max(bundles, -(-16 * total // capacity))
    while True:
        large = F.col("size") >= max(1, -(-total // bundles))
        bundle = F.pmod("alike", F.lit(bundles))
        small = groups.where(~large).groupBy(F.lit(False).alias("alone"), bundle.alias("unit")).agg(F.sum("size").alias("size")).collect()
        if not capacity or max((u.size for u in small), default=0) <= capacity:
            break
        bundles *= 2  # ends at the latest when every group stands alone
    units = [*groups.where(large).select(F.lit(True).alias("alone"), F.col("alike").alias("unit"), "size").collect(), *small]
    units.sort()
    sizes = [u.size for u in units]
    placed = best_fit_decreasing(sizes, capacity) if capacity else even_shards(sizes, shards)

    def places(alone: bool, name: str) -> DataFrame:
        chosen = [(u.unit, shard) for u, shard in zip(units, placed) if u.alone == alone]
        return F.broadcast(texts.sparkSession.createDataFrame(chosen, f"{name} bigint, {name}_shard int"))

    dealt = (
        measured.withColumn("bundle", bundle)
        .join(places(True, "alike"), "alike", "left")
        .join(places(False, "bundle"), "bundle", "left")
        .withColumn("shard", F.coalesce("alike_shard", "bundle_shard"))
        .withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(max(1, count // (rows * (max(placed, default=0) + 1))))))
        .select("key", "size", "crc", "shard", "cell")
    )
    # Rows are numbered within small cells, and each cell starts where the ones before it end.
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = dealt.groupBy("shard", "cell").count()
    cells = cells.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "crc", "size"))
    return (
        dealt.withColumn("place", place)
        .join(cells, ["shard", "cell"])
        .select(F.col("key").alias(key), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    dealt = shard_texts(read_table(spark, root, "documents", ["doc_id", "text"]))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
