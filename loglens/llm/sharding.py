"""Dealing documents into shards of equal bytes with equal texts side by side.

Balanced label propagation: a document's label is its shard, and its neighbours are the documents
of equal text.  In each round linked documents propose to move to the shard where most of their
neighbours' bytes are; each shard accepts the share of them that its free capacity allows.  At last
small documents, unlinked ones first, level the remaining differences.  Documents and groups of copies
that are large against a shard are placed before all others, the largest first, each as a whole in the
emptiest shard; only a group that fits into none is cut, and fills the emptiest shards.  Who moves is drawn
by hashes, so a round needs no order among documents and reruns agree.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.running_totals import kept, uniform, with_running_total

ROW_BYTES = 16
# A document or a group of copies is large from this part of a shard on.
LARGE_PARTS = 200


def balanced_shards(documents: DataFrame, shards: int = 40, rounds: int = 3, slack: float = 0.1) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for each row of ``documents``.

    Size is the text's UTF-8 bytes plus 16; a null text has no bytes, checksum 0 and no neighbours.
    The law is ``bytes``: shards are equal in size up to about one document.  ``slot`` numbers the
    rows of a shard from 0; ``grown_shard`` is null, since adding a shard deals everything anew.
    Equal rows are neighbours like other equal texts.
    """
    text = F.col("text")
    rows = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("same"),
        uniform("doc_id", text).alias("order"),
    )
    rows = kept(rows)
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    if not count:
        return _numbered(rows.withColumn("shard", F.lit(0)))
    fair = total / shards

    groups = rows.filter("same IS NOT NULL").groupBy("same").agg(F.count("*").alias("members"), F.sum("size").alias("bytes"))
    large = F.col("bytes") > fair / LARGE_PARTS
    # At most LARGE_PARTS groups for each shard are large.
    places, room = _placed([(r["same"], r["bytes"], r["members"]) for r in groups.filter(large).collect()], [fair] * shards, fair / LARGE_PARTS)
    columns = ["_same", "shard", "from", "until", "cut"]
    types = [pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.bool_()]
    table = pa.table([pa.array([p[k] for p in places], t) for k, t in enumerate(types)], columns)
    own = (F.col("same") == F.col("_same")) & (F.col("order") >= F.col("from")) & (F.col("order") < F.col("until"))
    rows = rows.join(F.broadcast(documents.sparkSession.createDataFrame(table)), own, "left").drop("_same", "from", "until")
    # Null texts and large groups could be many rows of one key; they need no join.
    settled = F.col("same").isNull() | F.col("cut").isNotNull()
    small = groups.filter(~large & (F.col("members") > 1)).select("same", F.col("same").alias("unit"))
    rows = rows.filter(settled).withColumn("unit", F.lit(None).cast("long")).unionByName(rows.filter(~settled).join(small, "same", "left")).drop("same")
    # All other documents start in shards drawn by the room that is left.
    rows = kept(rows.withColumn("shard", F.coalesce("shard", _filling({s: -max(1.0, r) for s, r in enumerate(room)}, shards, fair, -100)).cast("int")))
    linked, single = rows.filter("unit IS NOT NULL"), rows.filter("unit IS NULL")
    single_load = _loads(single)
    for turn in range(rounds):
        linked = kept(_moved(linked, single_load, shards, fair * (1 + slack), turn))
    rows = single.unionByName(linked)
    # Large steps first, then small documents; copies only where the others don't suffice, those of cut groups first.
    alone, typical = F.col("unit").isNull() & F.col("cut").isNull(), total / count
    cut, small = F.coalesce("cut", F.lit(False)), (F.col("size") <= typical) & F.coalesce("cut", F.lit(True))
    for turn, movable in enumerate([alone & (F.col("size") <= fair / 8), *[alone & (F.col("size") <= typical)] * 5, *[cut] * 2, *[small] * 3]):
        load = rows.groupBy("shard").agg(F.sum("size").alias("bytes"), F.sum(F.when(movable, F.col("size"))).alias("movable")).collect()
        surplus = {r["shard"]: r["bytes"] - fair for r in load}
        if max(abs(surplus.get(s, -fair)) for s in range(shards)) <= min(typical, fair / LARGE_PARTS):
            break
        leaves = [min(1.0, max(0.0, surplus.get(s, 0.0)) / max(1, {r["shard"]: r["movable"] or 0 for r in load}.get(s, 0))) for s in range(shards)]
        rows = kept(rows.withColumn("shard", F.when(movable & (uniform("order", F.lit(turn)) < _by_shard(leaves, "shard")), _filling(surplus, shards, fair, turn)).otherwise(F.col("shard"))))
    return _numbered(rows)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in 40 shards of equal bytes."""
    return balanced_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _placed(groups: list[tuple[int, int, int]], room: list[float], excess: float) -> tuple[list[tuple[int, int, float, float, bool]], list[float]]:
    """Group, shard, the part of the group's members that goes there (from, until) and whether the group is cut; and the room left.

    A group of several members is cut if it exceeds the room of every shard by more than ``excess``.
    """
    places, room = [], list(room)
    for same, size, members in sorted(groups, key=lambda g: (-g[1], g[0])):
        cut, done = members > 1 and size > max(room) + excess, 0.0
        while done < size:
            shard = max(range(len(room)), key=room.__getitem__)
            # What rounding leaves over goes with the rest.
            part = size - done if not cut or size - done <= room[shard] + 1 or room[shard] < 1 else room[shard]
            places.append((same, shard, done / size, 1.0 if done + part >= size else (done + part) / size, cut))
            room[shard] -= part
            done += part
    return places, room


def _loads(rows: DataFrame) -> dict[int, int]:
    """Bytes by shard: at most one small row per shard comes to the driver."""
    return {r["shard"]: r["bytes"] for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}


def _by_shard(values: list[float], shard: str) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])[F.col(shard)]


def _moved(linked: DataFrame, other_load: dict[int, int], shards: int, capacity: float, turn: int) -> DataFrame:
    """One round: moves towards the neighbours' shard, as far as its capacity goes."""
    cells = linked.groupBy("unit", "shard").agg(F.sum("size").alias("bytes"))
    homes = cells.groupBy("unit").agg(F.max_by("shard", F.struct("bytes", F.xxhash64("unit", "shard"))).alias("home"))
    rows = linked.join(homes, "unit")
    asked, room = [0] * shards, [capacity - other_load.get(s, 0) for s in range(shards)]
    # At most one row for each pair of shards comes to the driver.
    for r in rows.groupBy("shard", "home").agg(F.sum("size").alias("bytes")).collect():
        if r["shard"] == r["home"]:
            room[r["home"]] -= r["bytes"]
        else:
            asked[r["home"]] += r["bytes"]
    accepted = uniform("unit", F.lit(turn)) < _by_shard([max(0.0, r) / max(1, a) for r, a in zip(room, asked)], "home")
    return rows.withColumn("shard", F.when(accepted, F.col("home")).otherwise(F.col("shard"))).select(linked.columns)


def _filling(surplus: dict[int, float], shards: int, fair: float, turn: int) -> Column:
    """A shard below the fair size, drawn in proportion to what it lacks."""
    lacking = [max(0.0, -surplus.get(s, -fair)) for s in range(shards)]
    ends = [sum(lacking[: s + 1]) / sum(lacking) for s in range(shards)]
    draw = uniform("order", F.lit(-1 - turn))
    return F.least(F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e <= draw)), F.lit(max(s for s in range(shards) if lacking[s])))


def _numbered(rows: DataFrame) -> DataFrame:
    rows = with_running_total(rows, "shard", "order", F.lit(1), "slot")
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
