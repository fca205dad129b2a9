"""Near-duplicate document detection using bottom-k sketches of word shingles (Broder 1997).

All shingles are hashed with one function, and a document's sketch is its k smallest hashes. An inverted index on
those hashes generates candidates, the k smallest hashes in the union of two sketches estimate their similarity,
and matches are verified with the exact Jaccard similarity of the full sets.

Large clusters are never expanded into all pairs:

* Identical sets are deduplicated first.
* A set is indexed only under its rarest hashes, enough that any true match must share one (prefix filter). This
  keeps boilerplate out of the index.
* Members of a posting list are first compared only with its representative, which connects a cluster of near
  duplicates with one comparison per member.
* Only posting lists that still span multiple components get a second pass, using larger sketches to reduce
  variance. That pass compares each set with the other components, one cell (a bounded batch of members) at a time.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from martwright.functions.expressions import aliased_columns
from martwright.llm.runtime import (
    Store,
    make_array_udf,
    materialize,
    make_text_udf,
    workspace,
)
from martwright.llm.texts import (
    encode_utf8,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    window_hashes,
    word_hashes,
)
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup

# Number of standard deviations an estimate may fall below the threshold before the pair is pruned. The false
# negative rate is about 1 in 10^8 for a pair exactly at the threshold, and far lower for more similar pairs.
DEVIATIONS = 6

REFINED_SKETCH_SIZE = 2048
CELL_SHINGLES = 32_768


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.75
    sketch_size: int = 128

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and self.sketch_size > 0
        ):
            raise ValueError(f"{self} needs a threshold in (0, 1] and positive sizes")


def near_duplicate_groups(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Words are
    split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle counts as one shingle,
    and texts are never truncated. A null or blank text has no shingles and no matches. A row with a null id has
    no matches and no component, and is kept. Rows with duplicate ids are each evaluated on their own text.
    Other columns are ignored, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    with workspace(spark, "near-duplicates") as store:
        sketch_udf = _make_sketch_udf(
            documents, resemblance.shingle_words, resemblance.sketch_size
        )
        sketched = documents.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            sketch_udf("text").alias("set"),
        )
        sketches = store(sketched.select("doc_id", "text_hash", "set.*")).rows
        sets = store(_deduplicate_shingle_sets(sketches)).rows

        labelled = sets.join(
            _find_components(documents, sets, resemblance, store), "set_id", "left"
        )
        labelled = store(
            labelled.selectExpr(
                "fingerprint", "doc_id", "coalesce(component, set_id) AS component"
            )
        ).rows
        min_ids = labelled.groupBy("component").agg(
            *aliased_columns(smallest_id="min(doc_id)")
        )
        min_id_by_set = lookup(
            labelled, min_ids, "component", spread_by=["doc_id"]
        ).select("fingerprint", "smallest_id")
        clustered = lookup(
            sketches.drop("sketch"), min_id_by_set, "fingerprint", spread_by=["doc_id"]
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "if(doc_id IS NULL, NULL, coalesce(smallest_id, doc_id)) AS component_id",
        )
        return materialize(
            clustered.selectExpr("*", "doc_id <=> component_id AS kept"),
            "near-duplicate-groups",
        ).rows


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows, with all columns, whose id :func:`near_duplicate_groups` marks as kept at least once."""
    keep_flags = (
        near_duplicate_groups(documents, resemblance)
        .groupBy("doc_id")
        .agg(*aliased_columns(kept="bool_or(kept)"))
    )
    duplicate_ids = materialize(
        keep_flags.filter("NOT kept").select("doc_id"), "near-duplicate-ids"
    )
    return documents.join(
        duplicate_ids.as_keys(),
        documents["doc_id"] == duplicate_ids.rows["doc_id"],
        "anti",
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct shingle set with its first document and a ``set_id`` that is stable once materialized."""
    first_doc = "min_by(struct(doc_id, text_hash, n_shingles, sketch), doc_id)"
    sets = (
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("fingerprint")
        .agg(*aliased_columns(first=first_doc))
    )
    return sets.selectExpr(
        "monotonically_increasing_id() AS set_id", "fingerprint", "first.*"
    )


def _find_components(
    documents: DataFrame, sets: DataFrame, resemblance: SimilarityConfig, store: Store
) -> DataFrame:
    """Return a ``component`` for every ``set_id`` that has a match. Some unmatched sets may also be included."""
    postings = _build_inverted_index(
        sets, resemblance.threshold, resemblance.sketch_size, store
    )
    candidate_sets = _join_texts(
        sets.join(postings.select("set_id").distinct(), "set_id"), documents, store
    )

    candidates = store(_pair_with_representatives(postings)).rows
    singleton_cells = candidate_sets.selectExpr(
        "set_id AS cell",
        "set_id AS other",
        "array(sketch) sketches",
        "array(text) texts",
    )
    initial_components = connected_components(
        _verify_candidates(candidates, candidate_sets, singleton_cells, resemblance)
    )
    labels = candidate_sets.select("set_id").join(
        initial_components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    labels = store(
        labels.selectExpr("set_id", "coalesce(component, set_id) AS component")
    ).rows

    unresolved = store(
        _filter_multi_component_lists(postings, labels)
        .select("set_id", "component")
        .distinct()
    )
    if not unresolved.count:
        return labels
    edges = _find_cross_component_edges(
        store(candidate_sets.join(unresolved.as_keys(), "set_id")).rows,
        resemblance,
        store,
    )
    merged_components = connected_components(edges).selectExpr(
        "node AS component", "component AS united"
    )
    merged_labels = lookup(labels, merged_components, "component", spread_by=["set_id"])
    return merged_labels.selectExpr(
        "set_id", "coalesce(united, component) AS component"
    )


def _build_inverted_index(
    sets: DataFrame, threshold: float, sketch_size: int, store: Store
) -> DataFrame:
    """Return a posting for each of a sketch's rarest hashes that also occurs in another sketch.

    If two sketches share ``n`` hashes, the rarest of those is not among the ``n - 1`` most frequent of either.
    ``oddity`` is the fraction of a sketch's hashes that are unique to it, and ``largest_match`` is the maximum
    size of a set that could match this one with ``value`` as their rarest shared hash.
    """
    hashes = sets.selectExpr("set_id", "n_shingles", "explode(sketch) AS value")
    shared_hashes = store(
        hashes.groupBy("value")
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders > 1")
    ).rows
    with_frequencies = lookup(
        hashes, shared_hashes, "value", "inner", spread_by=["set_id"]
    )
    by_set = with_frequencies.groupBy("set_id", "n_shingles").agg(
        *aliased_columns(shared="sort_array(collect_list(struct(holders, value)))")
    )

    min_sampled_overlap = (
        f"{threshold}D * {sketch_size} - {_sketch_error_margin(threshold, sketch_size)}"
    )
    min_overlap = f"greatest(1, ceil(least({threshold}D * n_shingles, {min_sampled_overlap}) - 1e-9))"
    prefix = f"slice(shared, 1, int(greatest(0, size(shared) - {min_overlap} + 1)))"
    unique_fraction = f"1 - size(shared) / least(n_shingles, {sketch_size})"
    set_stats = by_set.selectExpr(
        "*", f"{unique_fraction} AS oddity", "size(shared) AS n_shared"
    )
    postings = set_stats.selectExpr(
        "* EXCEPT (shared)", f"posexplode({prefix}) AS (place, entry)"
    )
    # The remaining possible overlap is known only if the set and all its matches fit entirely in their sketches.
    max_overlap = (
        f"if(n_shingles <= {threshold * sketch_size}D, n_shared - place, n_shingles)"
    )
    largest_match = f"floor({max_overlap} * {(1 + threshold) / threshold}D + 1e-6) - n_shingles AS largest_match"
    return store(
        postings.selectExpr("entry.*", "set_id", "n_shingles", "oddity", largest_match)
    ).rows


def _sketch_error_margin(threshold: float, sketch_size: int) -> str:
    """Return SQL for how far a true match's overlap may fall below the expected count in a full union sketch.

    The sketch is a sample without replacement from a union of at most ``n_shingles / threshold`` shingles.
    """
    unsampled_fraction = f"greatest(0, 1 - {sketch_size * threshold}D / n_shingles)"
    return f"{DEVIATIONS} * sqrt({sketch_size * threshold * (1 - threshold)}D * {unsampled_fraction})"


def _join_texts(sets: DataFrame, documents: DataFrame, store: Store) -> DataFrame:
    stored_sets = store(sets.drop("fingerprint"))
    doc_ids = stored_sets.as_keys().select("doc_id")
    texts = (
        documents.select("doc_id", "text")
        .join(doc_ids, "doc_id", "semi")
        .withColumn("text_hash", xxhash64("text"))
    )
    return store(
        texts.dropDuplicates(["doc_id", "text_hash"]).join(
            stored_sets.rows, ["doc_id", "text_hash"]
        )
    ).rows


def _pair_with_representatives(postings: DataFrame) -> DataFrame:
    """Pair each set with the representative (the member with the lowest ``oddity``) of each of its posting lists."""
    representatives = postings.groupBy("value").agg(
        *aliased_columns(cell="min(struct(oddity, set_id)).set_id")
    )
    pairs = lookup(
        postings, representatives, "value", "inner", spread_by=["set_id"]
    ).filter("set_id != cell")
    return pairs.selectExpr("set_id", "set_id AS node", "cell").distinct()


def _filter_multi_component_lists(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled postings of lists that span multiple components, keeping the rarest of identical lists."""
    labelled_postings = postings.join(labels, "set_id")
    summaries = labelled_postings.groupBy("holders", "value").agg(
        *aliased_columns(
            mixed="min(component) != max(component)",
            members="bit_xor(xxhash64(set_id))",
            first="min(set_id)",
        )
    )
    identical_lists = summaries.filter("mixed").groupBy("members", "first")
    multi_component_hashes = identical_lists.agg(
        *aliased_columns(value="min(struct(holders, value)).value")
    ).select("value")
    return lookup(
        labelled_postings,
        multi_component_hashes,
        "value",
        "semi",
        spread_by=["set_id"],
        like=postings,
    )


def _find_cross_component_edges(
    sets: DataFrame, resemblance: SimilarityConfig, store: Store
) -> DataFrame:
    """Find ``(node, other)`` edges by comparing each set with the cells of larger components in its posting lists."""
    sketch_udf = _make_sketch_udf(sets, resemblance.shingle_words, REFINED_SKETCH_SIZE)
    refined_sketches = store(
        sets.select(
            "set_id", "n_shingles", sketch_udf("text")["sketch"].alias("sketch")
        )
    ).rows
    postings = _build_inverted_index(
        refined_sketches, resemblance.threshold, REFINED_SKETCH_SIZE, store
    )

    component_sizes = sets.groupBy("component").agg(
        *aliased_columns(shingles="sum(n_shingles)")
    )
    cell_assignments = lookup(
        sets.select("set_id", "component"),
        component_sizes,
        "component",
        spread_by=["set_id"],
    ).selectExpr(
        "set_id",
        "component",
        "struct(shingles, component) AS weight",
        f"struct(component, pmod(xxhash64(set_id), ceil(shingles / {CELL_SHINGLES})) AS part) AS cell",
    )
    labelled_postings = store(
        _filter_multi_component_lists(postings, cell_assignments)
    ).rows

    max_weights = labelled_postings.groupBy("value").agg(
        *aliased_columns(heaviest="max(weight)")
    )
    probes = (
        lookup(labelled_postings, max_weights, "value", spread_by=["set_id"])
        .filter("weight < heaviest")
        .drop("cell")
    )
    cell_postings = labelled_postings.groupBy(
        "value", "cell", col("weight").alias("cell_weight")
    ).agg(
        *aliased_columns(
            smallest_member="min(n_shingles)", cell_match="max(largest_match)"
        )
    )
    size_filter = "smallest_member <= largest_match AND n_shingles <= cell_match"
    candidates = probes.join(cell_postings, "value").filter(
        f"weight < cell_weight AND {size_filter}"
    )
    candidates = store(
        candidates.selectExpr("set_id", "component AS node", "cell").distinct()
    ).rows

    members = sets.join(labelled_postings.select("set_id", "cell").distinct(), "set_id")
    cells = members.groupBy("cell").agg(
        *aliased_columns(
            other="min(component)",
            sketches="collect_list(sketch)",
            texts="collect_list(text)",
        )
    )
    return _verify_candidates(candidates, sets, store(cells).rows, resemblance)


def _verify_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    cells: DataFrame,
    resemblance: SimilarityConfig,
) -> DataFrame:
    """Return a ``(node, other)`` edge for each candidate whose set matches a member of its cell.

    Texts are joined only for candidates that pass the sketch filter.
    """

    def join_columns(
        df: DataFrame, set_columns: list[str], cell_columns: list[str]
    ) -> DataFrame:
        df = df.join(sets.select("set_id", *set_columns), "set_id")
        return lookup(
            df,
            cells.select("cell", *cell_columns),
            "cell",
            "inner",
            spread_by=["set_id"],
            like=candidates,
        )

    threshold = resemblance.threshold
    sketch_size = resemblance.sketch_size
    union_sketch = f"slice(sort_array(array_union(sketch, theirs)), 1, {sketch_size})"
    overlap = f"size(array_intersect(array_intersect(sketch, theirs), {union_sketch}))"
    expected_overlap = (
        f"{threshold}D * least({sketch_size}, size(array_union(sketch, theirs)))"
    )
    sketch_filter = f"exists(sketches, theirs -> {overlap} + 1e-9 >= {expected_overlap} - {_sketch_error_margin(threshold, sketch_size)})"
    likely_matches = join_columns(
        candidates, ["n_shingles", "sketch"], ["sketches"]
    ).filter(sketch_filter)

    verify_udf = make_array_udf(
        candidates.sparkSession, partial(_is_similar_to_any, resemblance), "boolean"
    )
    return (
        join_columns(likely_matches, ["text"], ["texts", "other"])
        .filter(verify_udf("text", "texts"))
        .select("node", "other")
    )


def _make_sketch_udf(df: DataFrame, shingle_words: int, sketch_size: int):
    return_type = "n_shingles long, fingerprint binary, sketch array<long>"
    return make_text_udf(
        df.sparkSession,
        partial(_compute_sketches, shingle_words, sketch_size),
        return_type,
    )


def _compute_sketches(
    shingle_words: int, sketch_size: int, texts: pa.Array
) -> pa.Array:
    """Compute the size, 128-bit fingerprint and bottom-k sketch of each text's full shingle set."""
    words, offsets = word_hashes(texts)
    lengths = np.diff(offsets)
    # Zero padding after each text keeps shingles from spanning two texts and completes the shingle of a short text.
    padded_offsets = lengths_to_offsets(lengths + shingle_words - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words
    shingles = window_hashes(padded, shingle_words).view(np.int64)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)

    sets = []
    for start, count in zip(padded_offsets.tolist(), counts.tolist()):
        sorted_hashes = np.sort(shingles[start : start + count])
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    sizes = np.array([len(hashes) for hashes in sets], np.int64)
    bottom_k = np.concatenate([hashes[:sketch_size] for hashes in sets])
    return struct_array(
        n_shingles=sizes,
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
        ),
        sketch=list_array(lengths_to_offsets(np.minimum(sizes, sketch_size)), bottom_k),
    )


def _is_similar_to_any(
    resemblance: SimilarityConfig, texts: pa.Array, cells: pa.Array
) -> pa.Array:
    """Check whether each text matches any text in its cell, using exact Jaccard similarity on unhashed shingles."""
    threshold = Fraction(str(resemblance.threshold))

    @cache
    def get_shingles(text: bytes) -> frozenset[bytes]:
        words = text.lower().split()
        width = min(resemblance.shingle_words, len(words))
        return frozenset(
            map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        )

    def is_similar(left: frozenset[bytes], right: frozenset[bytes]) -> bool:
        overlap = len(left & right)
        return (
            overlap * threshold.denominator
            >= (len(left) + len(right) - overlap) * threshold.numerator
        )

    members = cells.cast(pa.list_(pa.large_binary())).to_pylist()
    match_flags = [
        any(is_similar(get_shingles(text), get_shingles(member)) for member in cell)
        for text, cell in zip(encode_utf8(texts), members)
    ]
    return pa.array(match_flags, pa.bool_())
