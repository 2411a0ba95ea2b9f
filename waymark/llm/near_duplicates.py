"""Exact Jaccard similarity join on word shingles, with adaptive prefix filtering.

Each document is represented by its set of word shingles, with A-Z lowercased; a text shorter than a
shingle counts as one shingle. Identical sets are deduplicated before the join. An inverted index
finds candidate pairs whose first common shingle appears early enough in both sets. Their extended
prefixes (see ``shingles``) must then meet the lower of the two required overlaps, and only those
pairs are verified against the full sets.

Grouping needs no edge between documents that are already connected, so each set is first compared
only with the *hubs* of its prefix: for each shingle, the most representative set containing it.
This connects a cluster of near-duplicates with one comparison per member. The full join then skips
all pairs within the same group.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from waymark.llm.census import SHARD_BYTES
from waymark.llm.components import connected_components
from waymark.llm.shingles import SimilarityConfig, profile_documents
from waymark.llm.staging import find_skewed_keys, store
from waymark.operators.joins import salted_join
from waymark.sources.scratch import create_scratch_folder, scratch_scope

# A frequent shingle's entries are split into posting lists of about this length.
LIST_LENGTH = 256

PAIR_COLUMNS = ["doc_id", "other_id"]


class SimilarPairs(NamedTuple):
    """All similarity edges in a corpus, without enumerating every pair of exact duplicates.

    ``copies`` maps each ``doc_id`` to the lowest ``other_id`` with an identical shingle set,
    excluding self-pairs. ``pairs`` lists each pair of similar sets once, by those lowest IDs, with
    its ``similarity``.
    """

    copies: DataFrame
    pairs: DataFrame


def _deduplicate_sets(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate sets, keyed by lowest ``doc_id``, and the duplicate edges."""
    # A set with a unique shingle cannot be a duplicate, even if all its listed shingles match.
    all_shingles_listed = size("shingles") == col("size")
    digest = concat_ws(":", xxhash64("size", "shingles"), xxhash64("shingles", "size"))
    eligible = profiles.filter("matches > 0 and doc_id is not null")
    hashed = eligible.filter(all_shingles_listed).withColumn("digest", digest)
    profile_aggs = [
        any_value(name).alias(name) for name in profiles.columns if name != "doc_id"
    ]
    deduplicated = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *profile_aggs
    )
    sets = store(
        deduplicated.unionByName(
            eligible.filter(~all_shingles_listed), allowMissingColumns=True
        )
    )
    canonical_ids = sets.select("digest", col("doc_id").alias("other_id"))
    duplicates = salted_join(
        hashed, canonical_ids, "digest", find_skewed_keys(hashed, "digest"), "inner"
    )
    return sets, store(duplicates.filter("doc_id != other_id").select(PAIR_COLUMNS))


def _build_prefix_index(sets: DataFrame, group: Column) -> DataFrame:
    """Build an inverted index with one ``entry`` per prefix shingle, salted across posting lists.

    Entries sort with the most representative set first, measured by the fraction of its shingles
    that other sets share. ``rest`` counts the set's remaining shingles, including this one.
    """
    n_shared = size("shingles")
    prefix = F.slice("shingles", 1, size("frequencies")).alias("shingles")
    exploded = sets.select(
        (-n_shared / col("size")).alias("oddness"),
        "doc_id",
        group.alias("group"),
        "size",
        n_shared.alias("shared"),
        posexplode(arrays_zip(prefix, "frequencies")),
    )
    n_lists = ceil(col("col.frequencies") / LIST_LENGTH)
    n_remaining = (col("shared") - col("pos")).cast("long").alias("rest")
    return exploded.select(
        col("col.shingles").alias("shingle"),
        n_lists.alias("lists"),
        pmod(xxhash64("doc_id"), n_lists).alias("list"),
        struct("oddness", "doc_id", "group", "size", n_remaining).alias("entry"),
    )


def _replicate_to_posting_lists(rows: DataFrame) -> DataFrame:
    list_ids = sequence(lit(0), col("lists") - 1)
    return rows.withColumn("list", explode(list_ids)).drop("lists")


def _can_reach_threshold(
    entry: Column, other_size: Column, threshold_pct: int
) -> Column:
    """Check whether a pair can reach the threshold, assuming this is its first common shingle."""
    return (
        entry["rest"] * (100 + threshold_pct)
        >= (entry["size"] + other_size) * threshold_pct
    )


def _filter_candidate_pairs(entry_pairs: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the distinct ID pairs whose ``entry`` and ``other`` both pass the positional filter."""
    entry, other = col("entry"), col("other")
    ids = entry["doc_id"], other["doc_id"]
    return (
        entry_pairs.filter(_can_reach_threshold(entry, other["size"], threshold_pct))
        .filter(_can_reach_threshold(other, entry["size"], threshold_pct))
        .select(least(*ids).alias("doc_id"), greatest(*ids).alias("other_id"))
        .distinct()
    )


def _join_with_hubs(sets: DataFrame) -> DataFrame:
    entries = _build_prefix_index(sets, col("doc_id"))
    hubs = entries.groupBy("shingle", "lists").agg(F.min("entry").alias("other"))
    entry_pairs = entries.join(_replicate_to_posting_lists(hubs), ["shingle", "list"])
    return entry_pairs.filter("entry.doc_id != other.doc_id")


def _join_across_groups(entries: DataFrame, threshold_pct: int) -> DataFrame:
    """Self-join the index on shingle, returning each cross-group pair of entries once.

    Only entries outside the group of the shingle's hub probe the index, so that group is never
    joined with itself.
    """
    entry = col("entry")
    group = col("entry.group")
    cross_group_shingles = (
        entries.groupBy("shingle", "lists")
        .agg(
            F.min("entry")["group"].alias("home"),
            F.min("entry.size").alias("least_size"),
            (F.min(group) < F.max(group)).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    eligible = store(
        entries.join(
            _replicate_to_posting_lists(cross_group_shingles), ["shingle", "list"]
        )
        .filter(_can_reach_threshold(entry, col("least_size"), threshold_pct))
        .select(*entries.columns, (group == col("home")).alias("is_home"))
    )
    probes = eligible.filter("not is_home").select(
        "shingle", "lists", entry.alias("other")
    )
    entry_pairs = _replicate_to_posting_lists(probes).join(
        eligible, ["shingle", "list"]
    )
    return entry_pairs.filter(col("is_home") | (group < col("other.group")))


def _verify(candidates: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep the candidates that meet both the extended-prefix overlap and the Jaccard threshold."""

    def get_prefix(side: str) -> Column:
        return F.slice(f"{side}.shingles", 1, col(f"{side}.length"))

    pairs = store(candidates)
    skewed_keys = find_skewed_keys(pairs, *PAIR_COLUMNS)
    prefix_length = (size("frequencies") + col("matches") - 1).alias("length")
    set_lookup = sets.select(
        "doc_id", struct("size", "shingles", "matches", prefix_length)
    )
    for join_key, side in zip(PAIR_COLUMNS, ("left", "right")):
        pairs = salted_join(
            pairs, set_lookup.toDF(join_key, side), join_key, skewed_keys, "inner"
        )
    prefix_overlap = size(array_intersect(get_prefix("left"), get_prefix("right")))
    intersection_size = when(
        prefix_overlap >= least("left.matches", "right.matches"),
        size(array_intersect("left.shingles", "right.shingles")).cast("long"),
    )
    union_size = col("left.size") + col("right.size") - col("shared")
    return store(
        # Use explode so the intersection is computed once instead of again in the filter.
        pairs.withColumn("shared", explode(array(intersection_size)))
        .filter(100 * col("shared") >= threshold_pct * union_size)
        .select(*PAIR_COLUMNS, (col("shared") / union_size).alias("similarity"))
    )


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> SimilarPairs:
    """Find all pairs of similar documents. Rows with a null ID or no words never match.

    The number of pairs is quadratic in the size of a near-duplicate cluster;
    ``group_near_duplicates`` avoids enumerating them.
    """
    threshold_pct = similarity.percent
    sets, duplicates = _deduplicate_sets(
        store(profile_documents(documents, similarity, shard_bytes))
    )
    entry_pairs = _join_across_groups(
        _build_prefix_index(sets, col("doc_id")), threshold_pct
    )
    return SimilarPairs(
        duplicates,
        _verify(
            _filter_candidate_pairs(entry_pairs, threshold_pct), sets, threshold_pct
        ),
    )


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected ID).

    The similarity threshold is inclusive. Null or blank text has an empty shingle set and no edges.
    Rows that share an ID are treated as one document with the edges of all their texts, and a row
    with a null ID has no component. Other columns are ignored, and empty input produces empty
    output.
    """
    threshold_pct = similarity.percent
    output_folder = create_scratch_folder(documents.sparkSession)

    def find_verified_edges(entry_pairs: DataFrame) -> DataFrame:
        return _verify(
            _filter_candidate_pairs(entry_pairs, threshold_pct), sets, threshold_pct
        ).select(PAIR_COLUMNS)

    with scratch_scope(documents.sparkSession):
        profiles = store(profile_documents(documents, similarity, shard_bytes))
        sets, duplicates = _deduplicate_sets(profiles)
        hub_components = connected_components(
            find_verified_edges(_join_with_hubs(sets))
        )
        entries = _build_prefix_index(
            _with_component_id(sets, hub_components), col("component_id")
        )
        cross_group_edges = find_verified_edges(
            _join_across_groups(entries, threshold_pct)
        )
        components = connected_components(
            duplicates.union(hub_components).union(cross_group_edges)
        )
        shingle_counts = profiles.select("doc_id", col("size").alias("n_shingles"))
        return output_folder.write(
            "groups", _with_component_id(shingle_counts, components)
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows whose ID is null or the lowest in its group, preserving all columns."""
    groups = group_near_duplicates(documents, similarity)
    duplicates = groups.filter("doc_id != component_id")
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )
