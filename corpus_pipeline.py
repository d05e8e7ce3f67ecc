"""Convert raw documents to token IDs: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Null text is treated as an empty string, a null source as a separate source, and
repeated rows as duplicates. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyroll.llm.batches import prepare_workers
from tallyroll.llm.byte_bpe import encode_with_checksums
from tallyroll.llm.corpus import eager_shuffle_cleanup, load_documents
from tallyroll.llm.exact_dedup import drop_exact_duplicates
from tallyroll.llm.jaccard_join import drop_near_duplicates
from tallyroll.llm.jobs import RANKS_FILE, SOURCE_WEIGHTS, quality_model
from tallyroll.llm.mixing import mix, round_robin_weights
from tallyroll.llm.pieces import tokenizer_file
from tallyroll.llm.quality import filter_by_quality
from tallyroll.operators.sizing import use_all_cores
from tallyroll.storage.outputs import Outputs
from tallyroll.storage.scratch import drop_scratch_tables, frees_scratch, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` in ``sf_dir``."""
    return filter_by_quality(docs, quality_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest ``doc_id``."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (word 5-gram Jaccard threshold of 0.8)."""
    prepare_workers(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled documents keep their ``doc_id``."""
    return mix(docs, round_robin_weights(SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per input row, with its token ``ids`` and round-trip checksums."""
    prepare_workers(spark)
    encoded = encode_with_checksums(
        use_all_cores(docs, "doc_id"), tokenizer_file(RANKS_FILE)
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as a Parquet table.

    With ``out_dir``, tables are stored there by stage name and an interrupted run resumes after the last
    completed stage. Otherwise each table stays in the shared scratch directory until the next is written.
    """
    tables = [
        Outputs(spark, out_dir).table(name) if out_dir else None for name, _ in STAGES
    ]
    completed = max(
        (
            count
            for count, table in enumerate(tables, start=1)
            if table and table.exists()
        ),
        default=0,
    )
    docs = tables[completed - 1].read() if completed else load_documents(spark, sf_dir)
    for (_, stage), table in zip(STAGES[completed:], tables[completed:], strict=True):
        with scratch_scope() as materialize, eager_shuffle_cleanup(spark):
            result = (table.replace if table else materialize)(
                stage(spark, docs, sf_dir)
            )
        drop_scratch_tables(docs)
        docs = result
    return docs
