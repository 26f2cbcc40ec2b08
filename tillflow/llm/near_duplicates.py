"""Near-duplicate detection using weighted MinHash LSH over TF-IDF and TF shingle vectors.

Texts that match on a full band of consistent weighted samples share an LSH bucket. Two texts in a bucket get an edge
if their exact weighted Jaccard similarity meets the threshold, and the clusters are the connected components.

Every text is sampled under both weightings, and either can produce an edge. TF-IDF finds duplicates that differ in
boilerplate. However, the more near duplicates a text has, the more it downweights their shared content relative to
their edits, so on its own it would split large clusters. TF depends only on the two texts, so works at any cluster size.

Buckets are never expanded into all pairs or collected in a single task. A bucket's centre is the text with the lowest
ratio of unique to shared weight, and buckets with the same centre form a neighbourhood. The first pass compares each
text with its centres, which usually connects them all. The second compares texts outside a neighbourhood's largest
cluster with its other clusters. Both passes use tiles of bounded size, and no candidate pair that could merge two
clusters is missed, regardless of bucket size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from tillflow.execution import get_parallelism
from tillflow.joins import Lookup, join_lookup
from tillflow.llm.frames import (
    Batches,
    join_results,
    map_batches,
    checkpoint_and_cleanup,
    checkpoint_lookup,
    text_digest,
    rebatch_by_group,
)
from tillflow.llm.shingle_weights import build_tfidf_vectors
from tillflow.llm.weighted_minhash import (
    WEIGHTINGS,
    VectorBlock,
    WeightedSampler,
    band_keys,
    extract_weights,
)
from tillflow.llm.words import find_runs
from tillflow.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# Under each weighting, the LSH false negative rate is 1 in 14,000 for a pair at similarity 0.8, and 1 in two billion
# at 0.9.
BANDS = 24
BAND_SAMPLES = 5

_ROUNDING_TOLERANCE = 1e-9
# Small enough never to be sampled, but avoids log(0).
_WEIGHT_EPSILON = 1e-30
# Caps each side of a tile at about 6 MB of vectors.
_TILE_SHINGLES = 250_000
_TILES_PER_TASK = 4
_TILE_KEY = ("centre", "i", "j")


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_samples: int = BAND_SAMPLES,
) -> DataFrame:
    """Cluster exact and near duplicates, adding ``class_id`` (smallest ``doc_id``) and ``class_size`` (row count).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A text shorter than a
    shingle counts as one shingle. A text without words matches only its exact duplicates, and null is treated as empty.
    Exact duplicates count once in the document frequencies, so adding one changes no similarity. Texts that meet
    ``threshold`` under TF weights are near duplicates in any corpus, even if their shared content is a template.

    Clustering depends only on the text, so ids may be null or repeated. A cluster with no ids has a null ``class_id``.
    """
    clusters_df = _cluster_texts(docs, threshold, shingle_words, bands, band_samples)
    labels_df = clusters_df.select(
        "digest", col("first.doc_id").alias("class_id"), "class_size"
    )
    defaults = {
        "class_id": coalesce("class_id", "doc_id"),
        "class_size": coalesce("class_size", lit(1)),
    }
    return join_results(docs, labels_df, {"digest": text_digest()}).withColumns(
        defaults
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_samples: int = BAND_SAMPLES,
) -> DataFrame:
    """Keep exactly one row, unchanged, per ``cluster_near_duplicates`` cluster: the one with the smallest ``doc_id``.

    Null ids sort last. Ties are broken by the text digest, then by the full row serialized as JSON.
    """
    clusters_df = _cluster_texts(docs, threshold, shingle_words, bands, band_samples)
    flags_df = clusters_df.select(
        "digest",
        col("first.doc_id").alias("first_id"),
        expr("digest = first.digest AS stays"),
    )
    flagged_df = join_results(
        docs.select(struct("*").alias("row")),
        flags_df,
        {"digest": text_digest("row.text")},
    )
    candidates_df = flagged_df.filter("stays AND row.doc_id <=> first_id")
    canonical_df = candidates_df.groupBy(text_digest("row.text")).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return (
        flagged_df.filter("stays IS NULL")
        .select("row.*")
        .union(canonical_df.select("row.*"))
    )


def _cluster_texts(
    docs: DataFrame, threshold: float, shingle_words: int, bands: int, band_samples: int
) -> DataFrame:
    """Map each ``digest`` in a multi-row cluster to the cluster's canonical row (``first``) and ``class_size``."""
    if not 0 < threshold <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    # The similarity of two texts is at most 1 / (1 + the sum of their own_ratio values).
    max_own_ratio = 1 / threshold - 1 + _ROUNDING_TOLERANCE
    vectors_df = checkpoint_and_cleanup(
        build_tfidf_vectors(docs, shingle_words, max_own_ratio).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    components_df = _cluster_candidates(
        vectors_df,
        _assign_lsh_buckets(vectors_df, len(WEIGHTINGS) * bands, band_samples),
        threshold,
        max_own_ratio,
    )

    texts_df = docs.groupBy(text_digest().alias("digest")).agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("rows")
    )
    digest_components_df = (
        vectors_df.select("node", "digest")
        .join(components_df, "node")
        .select("digest", "component")
    )
    duplicates_df = checkpoint_and_cleanup(
        texts_df.join(digest_components_df, "digest", "left")
        .filter("rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "digest",
            "component",
            "rows",
            "struct(doc_id IS NULL AS nameless, doc_id, digest) AS first",
        )
    )
    exact_duplicates_df = duplicates_df.filter("component IS NULL").selectExpr(
        "digest", "first", "rows AS class_size"
    )
    cluster_stats_df = duplicates_df.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("class_size")
    )
    return exact_duplicates_df.unionByName(
        join_lookup(
            duplicates_df.select("digest", "component"), cluster_stats_df, "component"
        ).drop("component")
    )


def _assign_lsh_buckets(
    vectors_df: DataFrame, bands: int, band_samples: int
) -> DataFrame:
    def assign_buckets(batches: Batches) -> Batches:
        sampler = WeightedSampler(bands * band_samples)
        for batch in batches:
            # Collapse the shingles unique to a text into one feature that no other text has.
            unique_features = np.frombuffer(
                b"".join(batch["digest"].to_pylist()), np.int64
            )[::2]
            lengths = batch["shingles"].value_lengths()
            shared_weights, unique_weights = extract_weights(batch)
            weights_by_text = np.split(shared_weights, np.cumsum(lengths)[:-1], 1)
            vectors = zip(
                _to_numpy(batch["shingles"]),
                unique_features,
                weights_by_text,
                unique_weights.clip(min=_WEIGHT_EPSILON).T,
            )
            bucket_keys = [
                band_keys(
                    sampler.sample(
                        np.append(shingles, unique_feature),
                        np.column_stack([weights, unique_weight]),
                    ),
                    bands,
                )
                for shingles, unique_feature, weights, unique_weight in vectors
            ]
            members = batch.select(["node", "own_ratio"]).append_column(
                "n_shingles", lengths
            )
            members = members.take(np.repeat(np.arange(len(batch)), bands))
            yield members.append_column("bucket", pa.array(np.concatenate(bucket_keys)))

    return checkpoint_and_cleanup(
        map_batches(
            vectors_df,
            assign_buckets,
            "node long, own_ratio double, n_shingles int, bucket long",
        )
    )


def _cluster_candidates(
    vectors_df: DataFrame, members_df: DataFrame, threshold: float, max_own_ratio: float
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    buckets_df = members_df.groupBy("bucket").agg(
        F.min(struct("own_ratio", "node")).alias("best"), count("*").alias("n")
    )
    collisions_df = join_lookup(
        members_df, buckets_df.filter("n > 1").drop("n"), "bucket"
    )
    eligible_df = collisions_df.filter(f"own_ratio + best.own_ratio <= {max_own_ratio}")
    candidates = checkpoint_lookup(
        eligible_df.selectExpr("best.node AS centre", "node", "n_shingles").distinct()
    )
    target_tile_rows = max(candidates.size, 1) / (
        _TILES_PER_TASK * get_parallelism(vectors_df.sparkSession)
    )
    neighbours_df = candidates.rows.withColumn("shares", lit(1 / target_tile_rows))
    first_pass_df = neighbours_df.selectExpr(
        "*", "node AS component", "node = centre AS leads"
    )
    components = _compute_components(
        _find_edges(first_pass_df, vectors_df, threshold, max_own_ratio).rows
    )

    labelled_df = join_lookup(
        neighbours_df.filter("node != centre"), components, "node", "left"
    )
    labelled_df = labelled_df.withColumn("component", coalesce("component", "node"))
    largest_components_df = (
        labelled_df.groupBy("centre", "component")
        .count()
        .groupBy("centre")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            count("*").alias("classes"),
        )
    )
    unresolved = checkpoint_lookup(
        largest_components_df.filter("classes > 1").drop("classes")
    )
    second_pass_df = join_lookup(labelled_df, unresolved, "centre").withColumn(
        "leads", expr("component != largest")
    )
    if (
        unresolved.size
        and (
            new_edges := _find_edges(
                second_pass_df, vectors_df, threshold, max_own_ratio
            )
        ).size
    ):
        components = _compute_components(components.rows.union(new_edges.rows))
    return components.rows


def _compute_components(edges_df: DataFrame) -> Lookup:
    return checkpoint_lookup(connected_components(edges_df).select("node", "component"))


def _find_edges(
    neighbours_df: DataFrame,
    vectors_df: DataFrame,
    threshold: float,
    max_own_ratio: float,
) -> Lookup:
    """Compare probe texts (flagged by ``leads``) with neighbours in other components and return edges for the matches.

    Each neighbourhood is a grid of tiles, with probes hash-partitioned across rows and all texts across columns. The
    grid is sized so that each tile fits in memory and a neighbourhood gets parallelism in proportion to its ``shares``.
    """
    num_splits_sql = f"ceil(greatest(sum(n_shingles) {{0}} / {_TILE_SHINGLES}, sqrt(sum(shares) {{0}})))"
    grids_df = neighbours_df.groupBy("centre").agg(
        expr(num_splits_sql.format("FILTER (WHERE leads)")).alias("n_rows"),
        expr(num_splits_sql.format("")).alias("n_columns"),
    )
    candidate_tiles_sql = "transform(sequence(1, n_rows), i -> struct(i, pmod(hash(node), n_columns) + 1 AS j, false AS leads))"
    probe_tiles_sql = "transform(sequence(1, n_columns), j -> struct(pmod(xxhash64(node), n_rows) + 1 AS i, j, true AS leads))"
    tiles_df = (
        join_lookup(neighbours_df, grids_df.filter("n_rows > 0"), "centre")
        .join(vectors_df, "node")
        .selectExpr(
            "centre",
            "component",
            *VectorBlock.COLUMNS,
            f"inline(concat({candidate_tiles_sql}, IF(leads, {probe_tiles_sql}, array())))",
        )
    )

    def compare_tiles(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, *_TILE_KEY):
            starts, lengths = find_runs(*(batch[name].to_numpy() for name in _TILE_KEY))
            tiles = (
                batch.slice(start, length) for start, length in zip(starts, lengths)
            )
            edges = [
                edge
                for tile in tiles
                for edge in _find_tile_edges(tile, threshold, max_own_ratio)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["component", "joins"]
            )

    partitioned_df = tiles_df.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    return checkpoint_lookup(
        map_batches(partitioned_df, compare_tiles, "component long, joins long")
    )


def _find_tile_edges(
    batch: pa.RecordBatch, threshold: float, max_own_ratio: float
) -> Iterator[tuple[int, int]]:
    """Yield edges between matching components. Matches merge immediately, so a tile yields fewer edges than rows."""
    tile = VectorBlock(batch)
    components = batch["component"].to_numpy().copy()
    is_probe = batch["leads"].to_numpy(zero_copy_only=False)
    own_ratios = batch["own_ratio"].to_numpy()
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            ~is_probe
            & (components != components[probe])
            & (own_ratios + own_ratios[probe] <= max_own_ratio)
        )
        candidates = candidates[
            tile.upper_bounds(probe, candidates) >= threshold - 2 * _ROUNDING_TOLERANCE
        ]
        matches = candidates[
            tile.similarities(probe, candidates) >= threshold - _ROUNDING_TOLERANCE
        ]
        if len(matches):
            merge_mask = np.isin(components, components[[probe, *matches]])
            component_ids, sizes = np.unique(components[merge_mask], return_counts=True)
            components[merge_mask] = largest_id = component_ids[sizes.argmax()]
            yield from (
                (component_id, largest_id)
                for component_id in component_ids
                if component_id != largest_id
            )


def _to_numpy(column: pa.ListArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
