"""Near-duplicate texts: SuperMinHash signatures, banding, verification on full sets, and union-find.

Texts that share a band's bucket are candidates. Their pairs are never listed. Candidates are
packed into blocks of bounded size and each block is compared within itself, which settles nearly
every bucket, even one with millions of near copies. Only the strays of a bucket, those outside its
main group, then visit its other blocks. Any two candidates are thus compared or already in one group.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import splitmix64
from tillhouse.llm.batches import with_computed_columns
from tillhouse.llm.frames import with_working_columns, restore_columns, text_or_empty
from tillhouse.llm.shingles import ShingleSets
from tillhouse.llm.union_find import find_connected_components
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

SIGNATURE_LENGTH = 256

# The chance that a pair right at the threshold shares no bucket.
_MISS_RATE = 1e-5

# A text weighs this much beyond its bytes, which bounds the number of tiny texts in a block.
_ROW_WEIGHT = 1000

# Signing takes a byte per shingle and slot, so it works on smaller chunks than other operators.
_SIGNATURE_CHUNK_SIZE = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    A component is named after its smallest id, which is the one kept. ``block_bytes`` bounds the
    text that one task compares at a time.

    A text that is null or has no word has no shingles and is linked with nothing; one with too few
    words is a single shingle; long ones are read whole. Rows that repeat an integer id share a
    component. A row without an id is kept and has no component. Other columns are ignored, and no
    rows give no rows.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    sketches = materialize(
        _compute_sketches(texts, shingle_words, *choose_lsh_bands(threshold)),
        "sketches",
    )
    originals, copy_links = _deduplicate_sketches(
        sketches.filter("id IS NOT NULL AND n_shingles > 0")
    )
    candidates = _find_candidates(originals)
    homes = _assign_blocks(candidates, block_bytes)
    candidate_texts = materialize(
        texts.join(homes, "id", "left_semi").distinct(), "candidates"
    )

    def verify(visits: DataFrame) -> DataFrame:
        return _verify_candidates(
            visits.join(candidate_texts, "id"),
            shingle_words,
            Fraction(threshold).limit_denominator(),
        )

    # The anchor joins each of its blocks, which ties the blocks of one mass of copies together.
    groups = find_connected_components(
        verify(homes.selectExpr("explode(array(id, anchor)) AS id", "block").distinct())
    )
    late_links = verify(_build_unmatched_blocks(candidates, homes, groups, block_bytes))
    groups = find_connected_components(groups.union(late_links).union(copy_links))
    return sketches.join(groups, "id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_duplicates(
    docs: DataFrame,
    components: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents that ``components`` keeps, with all their columns. Of rows that repeat id and text, one stays.

    A verdict holds for every text under its id. Where different texts may share an id, use :func:`deduplicate`.
    """
    verdicts = components.groupBy(F.col(id_column).alias("id"), "kept").count()
    affected = materialize(verdicts.filter("NOT kept OR count > 1"), "duplicates")
    rows = with_working_columns(
        docs, id=F.col(id_column), digest=F.sha2(F.col(text_column).cast("string"), 256)
    )
    # Stored apart, the few repeated ids have a known size and can be broadcast.
    repeated = rows.join(
        materialize(affected.filter("kept"), "repeated-ids"), "id", "left_semi"
    )
    chosen = keep_first(repeated, ["id", "digest"], [F.to_json(F.struct(rows.columns))])
    return restore_columns(
        rows.join(affected, "id", "left_anti").unionByName(chosen), docs
    )


def deduplicate(
    docs: DataFrame,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One document of each group of near copies, one with its smallest id. Texts that share an id are judged apart."""
    rows = with_working_columns(
        docs, id=F.col(id_column).cast("long"), text=F.col(text_column)
    )
    shared = materialize(
        rows.groupBy("id").count().filter("id IS NOT NULL AND count > 1"), "shared-ids"
    )
    if shared.isEmpty():
        components = find_near_duplicates(
            docs, threshold, id_column=id_column, text_column=text_column
        )
        return drop_duplicates(docs, components, id_column, text_column)

    # Each text under a shared id is searched under a key of its own, and the true ids then decide which stays.
    key = F.when(F.isnull("count"), F.col("id")).otherwise(F.xxhash64("id", "text"))
    keyed = rows.join(shared, "id", "left").withColumn("key", key)
    aliases = materialize(
        keyed.filter("count > 1").select("key", "id").distinct(), "aliases"
    )
    members = (
        find_near_duplicates(keyed, threshold, id_column="key")
        .dropna(subset="key")
        .join(aliases, "key", "left")
    )
    first = F.min_by("key", F.struct(F.coalesce("id", "key"), "key"))
    firsts = (
        members.groupBy("component_id")
        .agg(first.alias("key"))
        .select("key", F.lit(True).alias("kept"))
    )
    verdicts = members.select("key").join(firsts, "key", "left").fillna({"kept": False})
    return restore_columns(drop_duplicates(keyed, verdicts, "key"), docs)


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """The number of bands and their width: the widest that still find a pair right at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    widths = range(1, SIGNATURE_LENGTH + 1)
    width = max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (SIGNATURE_LENGTH // w) <= _MISS_RATE
        ),
        default=1,
    )
    return SIGNATURE_LENGTH // width, width


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: int, width: int
) -> DataFrame:
    def sketch(chunk: pa.Array) -> list:
        sets = ShingleSets.of(chunk, shingle_words)
        slots = sets.signatures(bands * width).reshape(len(chunk), width, bands)
        buckets = splitmix64(np.arange(bands, dtype=np.uint64))
        for row in range(width):
            buckets = splitmix64(buckets ^ slots[:, row])
        offsets = np.arange(len(chunk) + 1, dtype=np.int32) * bands
        return [
            sets.sizes,
            sets.digests(),
            pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel()),
        ]

    weighed = texts.withColumn(
        "weight", F.octet_length("text").cast("long") + _ROW_WEIGHT
    )
    schema = "n_shingles long, digest binary, buckets array<long>"
    return with_computed_columns(
        weighed, F.col("text"), sketch, schema, _SIGNATURE_CHUNK_SIZE
    ).drop("text")


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One sketch per distinct set, under its smallest id, and a link to that id from every other copy."""
    folded = sketches.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        *(F.max(c).alias(c) for c in ("weight", "buckets")),
    )
    originals = materialize(folded, "originals")
    copied = originals.filter("copies > 1").selectExpr("digest", "id AS original")
    return originals, lookup(
        sketches.select("id", "digest"), {"digest": copied}
    ).select("id", "original")


def _find_candidates(sets: DataFrame) -> DataFrame:
    """The members of every bucket that has several, with the smallest id among them as ``anchor``."""
    members = sets.select("id", "weight", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(
        F.min("id").alias("anchor"), F.max("id").alias("last")
    )
    shared = materialize(shared.filter("anchor < last").drop("last"), "buckets")
    return materialize(
        lookup(members, {"bucket": shared}).dropna(subset="anchor"), "members"
    )


def _assign_blocks(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Give each candidate one ``block``. Near copies tend to have the same lowest anchor, and so meet."""
    anchored = candidates.groupBy("id").agg(
        F.min("anchor").alias("anchor"), F.max("weight").alias("weight")
    )
    anchored = materialize(anchored, "anchored")
    loads = anchored.groupBy("anchor").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    split = lookup(
        anchored, {"anchor": materialize(loads.filter("blocks > 1"), "large-anchors")}
    )
    return split.selectExpr(
        "id",
        "anchor",
        "xxhash64(anchor, pmod(xxhash64(id), coalesce(blocks, 1))) AS block",
    )


def _build_unmatched_blocks(
    candidates: DataFrame, homes: DataFrame, groups: DataFrame, block_bytes: int
) -> DataFrame:
    """New blocks, as ``id`` and ``block``, in which every stray meets the bucket-mates that it has not met."""
    placed = homes.join(groups, "id", "left").select(
        "id", "block", F.coalesce("root", "id").alias("root")
    )
    members = candidates.join(placed, "id").groupBy("bucket", "block", "root")
    parties = materialize(
        members.agg(F.collect_set(F.struct("id", "weight")).alias("members")), "parties"
    )
    unsettled = (
        parties.groupBy("bucket", "root")
        .agg(
            F.expr("sum(size(members)) AS size"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(size, root)).root AS main"),
            F.expr("count(*) > 1 AND min(low) < max(high) AS is_open"),
        )
        .filter("is_open")
    )
    strays = F.expr(
        "flatten(collect_list(members) FILTER (WHERE root <> main)) AS strays"
    )
    stations = parties.join(unsettled, "bucket").groupBy("bucket", "block")
    stations = materialize(
        stations.agg(F.expr("any(root = main) AS has_main"), strays), "stations"
    )

    # Between two blocks that hold only strays, one visit is enough.
    trips = (
        stations.filter("size(strays) > 0")
        .drop("has_main")
        .join(stations.selectExpr("bucket", "block AS host", "has_main"), "bucket")
        .filter("host <> block AND (has_main OR host < block)")
        .groupBy("host", "block")
        .agg(F.expr("array_distinct(flatten(collect_list(strays))) AS strays"))
    )
    load = F.sum(
        F.expr("aggregate(strays.weight, 0L, (total, weight) -> total + weight)")
    )
    turn = F.floor(load.over(Window.partitionBy("host").orderBy("block")) / block_bytes)
    trips = materialize(trips.withColumn("block", F.xxhash64("host", turn)), "trips")
    hosts = homes.selectExpr("id", "block AS host").join(
        trips.select("host", "block").distinct(), "host"
    )
    return hosts.select("id", "block").union(
        trips.select(F.explode("strays.id"), "block")
    )


def _verify_candidates(
    visits: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compare the full sets within each block, and return one link per text to the first of its group."""

    def link(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        roots = ids[
            ShingleSets.of(block["text"].combine_chunks(), shingle_words).groups(
                threshold
            )
        ]
        return pa.table({"id": ids[ids != roots], "root": roots[ids != roots]})

    return visits.groupBy("block").applyInArrow(link, "id long, root long")
