"""Detect credentials and classify them as live or example by ownership, using only built-in Spark functions.

Candidates are found by regex and hashed immediately, so no plaintext secret is shuffled or stored. Distinct
repositories and owners are then counted per hash across the corpus. A value shared by many unrelated owners
is assumed to be copied from documentation. A random-looking value with a single owner, in any number of
repositories, is probably that owner's credential.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.corpus import join_salted_by_partition, text_or_empty
from tallyroll.operators.sizing import use_all_cores
from tallyroll.storage.scratch import materialize


class Detector(NamedTuple):
    """A regex rule for one kind of secret.

    Capture group ``group`` holds the secret and must end the match. Secrets shorter than ``min_length``
    are dropped. For patterns that also match harmless values, ``cue`` is a context regex that must match
    shortly before the value for it to count as a credential.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    cue: str = ""


# Patterns reported regardless of ownership: assignments to sensitive names, cloud access keys and
# long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector(
        "hex",
        r"[0-9a-f]{32,}",
        cue=r"(?i)key|secret|token|passw|auth|bearer|credential",
    ),
)

# Any long token with digits and mixed-case letters. Too broad to report unless its verdict is "live".
OPAQUE_TOKEN_DETECTOR = Detector(
    "opaque", r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*\d)(?=[\w-]*[a-z])(?=[\w-]*[A-Z])[\w-]+"
)

LIVE = "live"
EXAMPLE = "example"
UNCLEAR = "unclear"

# Substrings that indicate a placeholder value.
_PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|password|xxxx|12345678"
_MIN_DISTINCT_CHARACTERS = 6

# A value made up mostly of capitalized words is treated as a camel-case identifier.
_CAPITALIZED_WORD = "[A-Z][a-z]{3,}"
_MAX_WORD_FRACTION = 2 / 3

_MAX_CUE_DISTANCE = 40


def text_hash() -> Column:
    """Hash the text to distinguish rows with a null or duplicate ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def find_candidates(documents: DataFrame, repository: str, owner: str) -> DataFrame:
    """Return one row per match: ``doc_id``, ``text_hash``, ``repository``, ``owner``, ``kind``,
    ``match_start``, ``start``, ``end``, ``has_cue``, ``secret_sha256`` and ``looks_random``.

    Matches are leftmost and do not overlap within a kind. Positions are zero-based code point offsets,
    and ``end`` is exclusive. ``start`` is the secret's offset, which follows ``match_start`` in an assignment.
    """
    ownership_cols = F.col(repository).alias("repository"), F.col(owner).alias("owner")
    texts = documents.select(
        "doc_id", text_hash(), *ownership_cols, text_or_empty().alias("text")
    )
    detectors = (*BASE_DETECTORS, OPAQUE_TOKEN_DETECTOR)
    with_matches = texts.withColumns(
        {
            detector.kind: F.regexp_extract_all("text", F.lit(detector.pattern), 0)
            for detector in detectors
        }
    )
    spans = F.concat(
        *(
            _match_spans(F.col("text"), F.col(detector.kind), detector)
            for detector in detectors
        )
    )
    # Use inline_outer: with inline, Spark infers a filter that evaluates every pattern a second time.
    candidates = with_matches.select(
        "doc_id", "text_hash", "repository", "owner", F.inline_outer(spans)
    )
    n_distinct_chars = F.size(F.array_distinct(F.split("secret", "")))
    word_fraction = 1 - F.length(
        F.regexp_replace("secret", _CAPITALIZED_WORD, "")
    ) / F.length("secret")
    looks_human_written = F.col("secret").rlike(_PLACEHOLDER) | (
        word_fraction > _MAX_WORD_FRACTION
    )
    return (
        candidates.filter(F.col("kind").isNotNull())
        .withColumn("secret_sha256", F.sha2("secret", 256))
        .withColumn(
            "looks_random",
            (n_distinct_chars >= _MIN_DISTINCT_CHARACTERS) & ~looks_human_written,
        )
        .drop("secret")
    )


def count_ownership(candidates: DataFrame) -> DataFrame:
    """Return the distinct counts ``n_repositories`` and ``n_owners`` per ``secret_sha256``.

    Each stage uses partial aggregation, so a very common value does not produce a skewed group.
    """
    n_repositories, n_owners = (
        F.count_distinct(F.struct(col_name)) for col_name in ("repository", "owner")
    )
    return candidates.groupBy("secret_sha256").agg(
        n_repositories.alias("n_repositories"), n_owners.alias("n_owners")
    )


def scan_secrets(
    documents: DataFrame,
    *,
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return the rows of ``find_candidates`` with ``n_repositories``, ``n_owners`` and ``verdict`` added.

    ``repository`` and ``owner`` are column names; null counts as one distinct value in both. The verdict
    is "example" for a value with at least ``example_owners`` owners, or with multiple owners and at least
    ``example_repositories`` repositories; "live" for a random-looking value with a single owner and a
    matching cue; and "unclear" otherwise. Duplicate rows produce duplicate findings but do not affect counts.
    """
    candidates = materialize(
        find_candidates(use_all_cores(documents, "doc_id"), repository, owner)
    )
    ownership = materialize(count_ownership(candidates))
    n_owners = F.col("n_owners")
    is_example = (n_owners >= example_owners) | (n_owners > 1) & (
        F.col("n_repositories") >= example_repositories
    )
    is_live = (n_owners == 1) & F.col("looks_random") & F.col("has_cue")
    verdict = F.when(is_example, EXAMPLE).when(is_live, LIVE).otherwise(UNCLEAR)
    return (
        join_salted_by_partition(candidates, ownership, ["secret_sha256"])
        .withColumn("verdict", verdict)
        .filter(
            (F.col("kind") != OPAQUE_TOKEN_DETECTOR.kind) | (F.col("verdict") == LIVE)
        )
    )


def _match_spans(text: Column, matches: Column, detector: Detector) -> Column:
    """Compute spans from the lengths of matches and gaps, since Spark does not return match positions."""
    gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
    segment_lengths = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )
    secrets = F.regexp_extract_all(text, F.lit(detector.pattern), detector.group)
    spans = F.zip_with(
        F.arrays_zip(
            gaps.alias("gap"), matches.alias("match"), secrets.alias("secret")
        ),
        _running_sums(segment_lengths, F.size(matches)),
        lambda segment, end: F.struct(
            F.lit(detector.kind).alias("kind"),
            (end - F.length(segment["match"])).alias("match_start"),
            (end - F.length(segment["secret"])).alias("start"),
            end.alias("end"),
            F.right(segment["gap"], F.lit(_MAX_CUE_DISTANCE))
            .rlike(detector.cue)
            .alias("has_cue"),
            segment["secret"].alias("secret"),
        ),
    )
    valid_spans = F.filter(
        spans, lambda span: span["end"] - span["start"] >= detector.min_length
    )
    return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())


def _running_sums(values: Column, count: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan; appending one sum at a time would be quadratic."""

    def add_shifted(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(count)).cast("int")), values, add_shifted
    )
