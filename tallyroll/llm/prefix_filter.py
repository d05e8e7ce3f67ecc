"""Prefix filtering to separate texts that share only a template, without pairwise comparison.

With n-grams sorted by ascending document frequency, two texts that meet the similarity threshold share an n-gram
in their prefixes (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Template n-grams sort last. The ``circle`` column identifies a connected component of texts linked by these
rare prefix n-grams, so no near-duplicate pair spans two components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.batches import changes, map_texts, lengths_to_offsets
from tallyroll.llm.minhash import hash_ngrams
from tallyroll.operators.components import connected_components
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.sizing import use_all_cores
from tallyroll.storage.scratch import frees_scratch, materialize

# Prevents floating-point error from rounding an integer-valued product up to the next integer.
_ROUNDING_TOLERANCE = 1e-6


@frees_scratch
def find_circles(
    texts: DataFrame, n: int, threshold: float, code_points: bool = False
) -> DataFrame:
    """Return the component (``circle``) of each distinct ``digest`` and ``text``, omitting texts with no candidates."""

    def distinct_ngrams(batch: pa.Array) -> pa.Array:
        ngrams, offsets = hash_ngrams(batch, n, code_points)
        rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
        ngrams = ngrams[np.lexsort([ngrams, rows])]
        is_new = changes(ngrams) | changes(rows)
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(is_new)[offsets], pa.int32()),
            ngrams[is_new].view(np.int64),
        )

    ngram_sets = materialize(
        texts.select(
            "digest",
            map_texts(distinct_ngrams, "array<long>", F.col("text")).alias("grams"),
        )
    )
    with_size = use_all_cores(ngram_sets, "digest").withColumn("size", F.size("grams"))
    exploded = with_size.select("digest", "size", F.explode("grams").alias("gram"))
    shared_ngrams = materialize(
        exploded.groupBy("gram").agg(F.count("*").alias("texts")).filter("texts > 1")
    )
    sorted_ngrams = (
        join_skewed(exploded, shared_ngrams, ["gram"], "inner", spread_by="digest")
        .groupBy("digest", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("texts", "gram")))["gram"].alias(
                "shared"
            )
        )
    )

    def prefix_length(overlap: float) -> Column:
        """Return the prefix length, in shared n-grams, needed to detect ``overlap * size`` common n-grams."""
        return F.greatest(
            F.size("shared")
            - F.ceil(overlap * F.col("size") - _ROUNDING_TOLERANCE)
            + 1,
            F.lit(0),
        ).cast("int")

    # The shorter text of a matching pair shares a larger fraction of its n-grams, so it needs a shorter prefix.
    prefix_ngrams = F.posexplode(F.slice("shared", 1, prefix_length(threshold))).alias(
        "place", "gram"
    )
    short_prefix_length = prefix_length(2 * threshold / (1 + threshold))
    prefixes = materialize(
        sorted_ngrams.withColumn("if_shorter", short_prefix_length).select(
            "digest", "if_shorter", prefix_ngrams
        )
    )
    representatives = materialize(
        prefixes.filter("place < if_shorter")
        .groupBy("gram")
        .agg(F.min("digest").alias("hub"))
    )
    edges = join_skewed(
        prefixes, representatives, ["gram"], "inner", spread_by="digest"
    ).select("digest", "hub")
    components = connected_components(edges.filter("digest != hub"))
    return materialize(components.select("node", "component").toDF("digest", "circle"))
