"""Approximate nearest neighbour search: for each series, find the sources that track it most closely.

Series are only compared within small blocks, built in two ways. Locality-sensitive hashing (LSH) buckets similar
profiles by which side of a set of hyperplanes they lie on. NN-Descent groups a series with its current neighbours and
reverse neighbours, since a neighbour's neighbour is likely a neighbour (Dong, Charikar and Li, WWW 2011).

Each currency is iterated until a sample of its series reaches the target recall against exact neighbours from one full
scan. This bounds the work per task and measures accuracy directly. Blocks are determined only by the data and by
hashes, so the result does not depend on how the input is partitioned.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.functions.dates import DateRange
from ratemill.functions.returns import unrounded_return_pct
from ratemill.operators.returns import filter_positive_prices, with_previous_price
from ratemill.operators.series import collect_series_histories
from ratemill.operators.skew import skew_aware_join
from ratemill.schemas import SERIES_KEY

CANDIDATE_SCHEMA = (
    "source_id bigint, char_code string, neighbour_source_id bigint, distance double"
)

SAMPLE_SIZE = 128
SCANNED_PER_BLOCK = 1024

# A currency converges when this fraction of its sample's neighbours is within DISTANCE_TOLERANCE times the exact distance.
TARGET_RECALL = 0.96
DISTANCE_TOLERANCE = 1.1


def build_return_profiles(rates: DataFrame, date_range: DateRange) -> DataFrame:
    """Collect percent returns into `profile` for each series with a positive price on every day of an inclusive range."""
    prices = with_previous_price(
        filter_positive_prices(rates).where(date_range.covers("rate_date"))
    ).where(F.col("row_no") > 1)
    histories = collect_series_histories(
        prices, unrounded_return_pct(F.col("ticks"), F.col("previous_ticks"))
    )
    complete_histories = histories.where(
        F.size("values") == (date_range.end - date_range.start).days
    )
    return complete_histories.select(*SERIES_KEY, F.col("values").alias("profile"))


def find_nearest_series(
    profiles: DataFrame, places: int = 5, block_size: int = 64
) -> DataFrame:
    """Find each profile's `places` approximate nearest neighbours in its currency, ranked by exact Euclidean `distance`."""
    if block_size < 8 * places:
        raise ValueError(
            "A block must hold at least eight times as many series as there are places."
        )
    profiles = checkpoint_df(profiles)
    sample_rank = F.row_number().over(
        Window.partitionBy("char_code").orderBy(F.xxhash64(*SERIES_KEY))
    )
    samples = checkpoint_df(
        profiles.withColumn("draw", sample_rank)
        .where(F.col("draw") <= SAMPLE_SIZE)
        .drop("draw")
    )
    unconverged = checkpoint_df(
        profiles.groupBy("char_code").agg(F.count("*").alias("series"))
    )
    ground_truth = checkpoint_df(
        _rank_candidates(
            _search_blocks(
                _build_exact_search_blocks(profiles, samples, unconverged), places
            ),
            places,
        )
    )

    neighbours, iteration = ground_truth.limit(0), 0
    while not unconverged.isEmpty():
        active_profiles = skew_aware_join(
            profiles, unconverged, ["char_code"], "left_semi"
        )
        # The first iteration has no neighbourhoods yet, so treat each currency as one group, which yields random blocks.
        neighbourhoods = (
            _build_neighbourhoods(neighbours, active_profiles)
            if iteration
            else active_profiles.withColumn("group", F.lit(0))
        )
        groups = _assign_lsh_buckets(
            profiles, _build_hyperplanes(samples, unconverged, iteration, block_size)
        ).unionByName(neighbourhoods)
        candidates = _search_blocks(
            _split_into_blocks(checkpoint_df(groups), iteration, block_size), 2 * places
        )
        neighbours = checkpoint_df(
            _rank_candidates(candidates.union(neighbours.drop("place")), 2 * places)
        )
        unconverged = checkpoint_df(
            _find_unconverged_currencies(unconverged, neighbours, ground_truth, places)
        )
        iteration += 1
    return neighbours.where(F.col("place") <= places).select(
        *SERIES_KEY, "place", "neighbour_source_id", "distance"
    )


def _build_exact_search_blocks(
    profiles: DataFrame, samples: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Hash-partition each currency's series into blocks and replicate its sample to every block as queries."""
    num_blocks = F.ceil(F.col("series") / SCANNED_PER_BLOCK)
    targets = skew_aware_join(profiles, currencies, ["char_code"]).withColumn(
        "block", F.pmod(F.xxhash64("source_id"), num_blocks)
    )
    queries = samples.join(currencies, "char_code").withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    queries = queries.withColumns({"asks": F.lit(True), "answers": F.lit(False)})
    return targets.withColumns(
        {"asks": F.lit(False), "answers": F.lit(True)}
    ).unionByName(queries)


def _build_hyperplanes(
    samples: DataFrame, currencies: DataFrame, iteration: int, block_size: int
) -> DataFrame:
    """Build each currency's `planes`, one per binary split needed to reduce its series count to `block_size`.

    Each hyperplane lies midway between two sampled profiles, so dense clusters are split most often.
    """

    def build_plane(plane_index: Column) -> Column:
        anchor_indices = (
            F.pmod(
                F.xxhash64(plane_index, F.lit(iteration), F.lit(side)),
                F.size("anchors"),
            )
            for side in (0, 1)
        )
        return F.array(*(F.col("anchors")[index] for index in anchor_indices))

    anchors = samples.groupBy("char_code").agg(
        F.sort_array(F.collect_list("profile")).alias("anchors")
    )
    placeholders = F.array_repeat(
        F.lit(0), F.ceil(F.log2(F.col("series") / block_size)).cast("int")
    )
    planes = F.transform(placeholders, lambda _, plane_index: build_plane(plane_index))
    return checkpoint_df(
        anchors.join(currencies, "char_code").select(
            "char_code", planes.alias("planes")
        )
    )


def _assign_lsh_buckets(profiles: DataFrame, hyperplanes: DataFrame) -> DataFrame:
    def squared_distance(anchor: Column) -> Column:
        return F.aggregate(
            F.zip_with("profile", anchor, lambda a, b: a - b),
            F.lit(0.0),
            lambda acc, x: acc + x * x,
        )

    signature = F.transform(
        "planes",
        lambda anchors: squared_distance(anchors[0]) < squared_distance(anchors[1]),
    )
    return profiles.join(hyperplanes, "char_code").select(
        *profiles.columns, F.xxhash64(signature).alias("group")
    )


def _build_neighbourhoods(neighbours: DataFrame, profiles: DataFrame) -> DataFrame:
    src_col = "source_id"
    dst_col = "neighbour_source_id"
    members = neighbours.select(
        "char_code",
        F.stack(F.lit(2), src_col, dst_col, dst_col, src_col).alias(
            "group", "source_id"
        ),
    )
    return checkpoint_df(members.distinct()).join(profiles, list(SERIES_KEY))


def _split_into_blocks(groups: DataFrame, iteration: int, block_size: int) -> DataFrame:
    """Split groups larger than `block_size`, such as many duplicate series, using a hash-based salt."""
    group_key = ["char_code", "group"]
    oversized_groups = (
        groups.groupBy(group_key)
        .agg(F.ceil(F.count("*") / block_size).alias("parts"))
        .where(F.col("parts") > 1)
    )
    salt = F.pmod(
        F.xxhash64("source_id", "group", F.lit(iteration)),
        F.coalesce("parts", F.lit(1)),
    )
    block_cols = {
        "block": F.xxhash64("group", salt),
        "asks": F.lit(True),
        "answers": F.lit(True),
    }
    return skew_aware_join(groups, oversized_groups, group_key, "left").withColumns(
        block_cols
    )


def _search_blocks(blocks: DataFrame, places: int) -> DataFrame:
    members = F.sort_array(
        F.collect_list(F.struct("source_id", "asks", "answers", "profile"))
    ).alias("members")
    return (
        blocks.groupBy("char_code", "block")
        .agg(members)
        .mapInArrow(partial(_find_nearest_in_blocks, places=places), CANDIDATE_SCHEMA)
    )


def _find_nearest_in_blocks(
    batches: Iterator[pa.RecordBatch], places: int
) -> Iterator[pa.RecordBatch]:
    """Yield the nearest target series for each query series within each block, excluding self-matches."""
    for batch in batches:
        *columns, profiles = batch["members"].flatten().flatten()
        source_ids, is_query, is_target = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        vectors = profiles.flatten().to_numpy().reshape(len(source_ids), -1)
        block_indices = batch["members"].value_parent_indices().to_numpy()
        block_results = []
        for row_indices in np.split(
            np.arange(len(source_ids)), np.flatnonzero(np.diff(block_indices)) + 1
        ):
            queries = row_indices[is_query[row_indices]]
            targets = row_indices[is_target[row_indices]]
            distances = np.linalg.norm(
                vectors[queries, None] - vectors[targets], axis=2
            )
            nearest_indices = distances.argsort(kind="stable")[:, : places + 1]
            nearest_distances = np.take_along_axis(distances, nearest_indices, axis=1)
            block_results.append(
                (
                    queries.repeat(nearest_indices.shape[1]),
                    targets[nearest_indices].ravel(),
                    nearest_distances.ravel(),
                )
            )
        queries, targets, distances = map(np.concatenate, zip(*block_results))
        pairs = [
            source_ids[queries],
            batch["char_code"].take(block_indices[queries]),
            source_ids[targets],
            distances,
        ]
        yield pa.record_batch(
            pairs, [*SERIES_KEY, "neighbour_source_id", "distance"]
        ).filter(pairs[0] != pairs[2])


def _rank_candidates(candidates: DataFrame, places: int) -> DataFrame:
    distance_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "distance", "neighbour_source_id"
    )
    ranked = candidates.withColumn("place", F.dense_rank().over(distance_window))
    return ranked.where(F.col("place") <= places).distinct()


def _find_unconverged_currencies(
    currencies: DataFrame, neighbours: DataFrame, ground_truth: DataFrame, places: int
) -> DataFrame:
    """Return the currencies with incomplete neighbour lists or a sample recall below `TARGET_RECALL`."""
    distance_limits = ground_truth.select(
        *SERIES_KEY,
        "place",
        (F.col("distance") * DISTANCE_TOLERANCE + 1e-10).alias("limit")
    )
    compared = neighbours.where(F.col("place") <= places).join(
        distance_limits, [*SERIES_KEY, "place"], "left"
    )
    is_within_tolerance = (F.col("distance") <= F.col("limit")).cast("int")
    metrics = compared.groupBy("char_code").agg(
        F.count("*").alias("filled"), F.avg(is_within_tolerance).alias("close_share")
    )
    expected_count = F.col("series") * F.least(F.col("series") - 1, F.lit(places))
    is_unconverged = (F.coalesce("filled", F.lit(0)) < expected_count) | (
        F.col("close_share") < TARGET_RECALL
    )
    return (
        currencies.join(metrics, "char_code", "left")
        .where(is_unconverged)
        .select(currencies.columns)
    )
