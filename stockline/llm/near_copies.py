"""Groups of texts whose word shingles are nearly the same.

Two texts are linked when the Jaccard similarity of their shingle sets reaches
a threshold. Texts with equal sets form a class, and one of each class goes on.
MinHash bands send similar classes to common buckets; the bands are chosen so
that a pair at the threshold misses all buckets with a stated, tiny chance.
Each bucket compares whole texts exactly. A bucket too large for one task is
split into blocks, each visited by its smallest member. Then the members not yet
connected to the bucket's largest group are cut into tiles, which meet each other
and those of the largest group two at a time. So each pair still meets, and no
comparison holds more than two tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockline.llm.components import connected_components
from stockline.llm.membership import likely_members
from stockline.llm.text_arrays import mix, shingle_sets, small_batches
from stockline.session import new_workspace
from stockline.sources.tables import materialize

#: finds linked positions among shingle sets; see signature_tree.similar_links
Matcher = Callable[[list[np.ndarray], np.ndarray, int], list[tuple[int, int]]]


@dataclass(frozen=True)
class Bands:
    """`count` bucket keys for each text, each from `rows` minimum hashes."""

    rows: int
    count: int


def tune_bands(percent: int, miss: float, unlike: float = 0.3, collide: float = 0.6) -> Bands:
    """Fewest rows for which pairs at the threshold are missed with chance `miss`
    at most and pairs of similarity `unlike` meet with chance `collide` at most."""
    options = [Bands(rows, ceil(log(miss) / log(1 - (percent / 100) ** rows))) for rows in range(1, 7)]
    return next((b for b in options if 1 - (1 - unlike ** b.rows) ** b.count <= collide), options[-1])


def sketch_schema(kind: T.DataType) -> T.StructType:
    """Columns of a sketch whose ids are of type `kind`."""
    longs = [T.StructField(name, T.LongType()) for name in ("n_shingles", "set_a", "set_b")]
    return T.StructType([T.StructField("id", kind), *longs, T.StructField("keys", T.ArrayType(T.LongType()))])


def sketch_rows(ids: pa.Array, sets: list[np.ndarray], bands: Bands) -> pa.RecordBatch:
    """Set size, a 128-bit digest and bucket keys of each shingle set; an empty set has no keys."""
    factors = np.random.default_rng(7).integers(0, 1 << 32, (bands.count, bands.rows), np.uint32) | np.uint32(1)
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    digests = np.zeros((2, len(sets)), np.uint64)
    keys = np.zeros((len(full), bands.count), np.uint64)
    if len(full):
        flat = np.concatenate([sets[i] for i in full])
        first = np.cumsum(sizes[full]) - sizes[full]
        digests[:, full] = np.add.reduceat(flat, first), np.add.reduceat(mix(flat), first)
        short = (flat >> np.uint64(32)).astype(np.uint32)
        for band, row in enumerate(factors):
            key = np.full(len(full), band + 1, np.uint64)
            for factor in row:
                key = mix(key + np.minimum.reduceat(short * factor, first))
            keys[:, band] = key
    ends = np.r_[0, np.cumsum((sizes > 0) * bands.count)].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests),
         pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))],
        names=["id", "n_shingles", "set_a", "set_b", "keys"])


def sketches(texts: DataFrame, bands: Bands) -> DataFrame:
    """Sketch of the word shingles of each (id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield sketch_rows(batch.column("id"), list(shingle_sets(batch.column("text"))), bands)

    return texts.select("id", "text").mapInArrow(sketch, sketch_schema(texts.schema["id"].dataType))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream of rows sorted by `keys` into one table for each key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for v in values:
            changed[1:] |= v[1:] != v[:-1]
        changed[0] = last is not None and last != tuple(v[0] for v in values)
        start = 0
        for cut in np.flatnonzero(changed).tolist():
            if cut > start:
                held.append(batch.slice(start, cut - start))
            yield pa.Table.from_batches(held)
            held, start = [], cut
        held.append(batch.slice(start))
        last = tuple(v[-1] for v in values)
    if held:
        yield pa.Table.from_batches(held)


def _compare(placed: DataFrame, texts: DataFrame, match: Matcher, percent: int) -> DataFrame:
    """Links (a, b) found inside each (bucket, block) of `placed`."""
    kind = placed.schema["id"].dataType

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket", "block"]):
            if group.num_rows > 1:
                ids = group.column("id").combine_chunks()
                found = match(list(shingle_sets(group.column("text"))), group.column("mark").to_numpy(), percent)
                if found:
                    left, right = (pa.array(x, pa.int64()) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([ids.take(left), ids.take(right)], names=["a", "b"])

    rows = (placed.join(texts.select("id", "text"), "id")
            .select("bucket", "block", "id", "mark", "text")
            .repartition("bucket", "block").sortWithinPartitions("bucket", "block"))
    return rows.mapInArrow(links, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def similar_groups(texts: DataFrame, sketched: DataFrame, match: Matcher, percent: int = 80,
                   block_rows: int = 1000) -> DataFrame:
    """Component of each row of `sketched` under links of similar texts.

    `texts` holds (id, text) with unique ids, `sketched` is its stored result of
    `sketches`. Returns (id, n_shingles, component), the component being the
    smallest id that links lead to. Rows without shingles stay alone.
    """
    classes = (sketched.where("size(keys) > 0").groupBy("set_a", "set_b")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    classes = materialize(classes, new_workspace(sketched.sparkSession, "classes"))
    members = (sketched.select("id", "keys").join(classes.select("id"), "id")
               .select("id", F.explode("keys").alias("bucket")))
    # Similar texts share many buckets; of buckets with the same members one is enough.
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("size"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("who"))
               .where("size > 1").groupBy("size", "first", "who").agg(F.min("bucket").alias("bucket"))
               .withColumn("blocks", F.ceil(F.col("size") / block_rows)))
    placed = materialize(members.join(buckets, "bucket"), new_workspace(sketched.sparkSession, "buckets"))
    # Only members' texts are compared, so they are set aside once.
    wanted = placed.select("id").distinct()
    held = materialize(likely_members(texts.select("id", "text"), "id", wanted).join(wanted.hint("merge"), "id"),
                       new_workspace(sketched.sparkSession, "texts"))
    home = F.expr("pmod(xxhash64(id, bucket), blocks)")
    every = F.expr("sequence(0L, blocks - 1)")
    spread = placed.withColumn("block", F.explode(F.when(F.col("id") == F.col("first"), every).otherwise(F.array(home))))
    links = _compare(spread.withColumn("mark", F.xxhash64("id")), held, match, percent).distinct().checkpoint()
    components = connected_components(links)
    split = placed.where("blocks > 1")
    if not split.isEmpty():
        components = components.checkpoint()
        marked = (split.join(components.withColumnRenamed("node", "id"), "id", "left")
                  .withColumn("mark", F.xxhash64(F.coalesce("component", "id"))))
        largest = (marked.groupBy("bucket", "mark").count().groupBy("bucket")
                   .agg(F.max_by("mark", "count").alias("main"), F.max("count").alias("joined"), F.count("*").alias("groups"))
                   .where("groups > 1"))
        # Tiles of loose members come first. Each of them meets every other tile; the main group's tiles only meet those.
        tiled = (marked.join(largest, "bucket").withColumn("is_main", F.col("mark") == F.col("main"))
                 .withColumn("loose", F.ceil((F.col("size") - F.col("joined")) / block_rows))
                 .withColumn("tiles", F.col("loose") + F.ceil(F.col("joined") / block_rows))
                 .withColumn("tile", F.expr("if(is_main, loose + pmod(xxhash64(id, bucket), tiles - loose), pmod(xxhash64(id, bucket), loose))")))
        roaming = (tiled.withColumn("other", F.explode(F.expr("sequence(0L, if(is_main, loose, tiles) - 1)"))).where("other <> tile")
                   .withColumn("block", F.expr("least(tile, other) * tiles + greatest(tile, other)")))
        more = _compare(roaming, held, match, percent).distinct()
        components = connected_components(links.union(more))
    named = (classes.join(components.withColumnRenamed("node", "id"), "id", "left")
             .where("copies > 1 or component is not null")
             .select("set_a", "set_b", F.coalesce("component", "id").alias("component")))
    return (sketched.join(named, ["set_a", "set_b"], "left")
            .select("id", "n_shingles", F.coalesce(F.when(F.size("keys") > 0, F.col("component")), "id").alias("component")))
