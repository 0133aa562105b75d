"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of the documents table. Empty input produces empty output. Run
it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, when

from gaugeline.llm.decontamination import Decontaminator
from gaugeline.llm.jaccard import JaccardJoin
from gaugeline.llm.quality import QualityRules
from gaugeline.llm.queries import (
    DOCUMENT_COLUMNS,
    pack_documents,
    read_benchmark,
    read_documents,
)
from gaugeline.llm.secrets import scan_secrets
from gaugeline.session import build_session
from gaugeline.sources.scratch import scratch_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop null, empty, low-quality or boilerplate-heavy documents."""
    filtered = QualityRules().apply(docs.select(*DOCUMENT_COLUMNS)).where("kept")
    return _recompute_n_chars(filtered, changed="n_lines_removed > 0")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts with no words never match."""
    return JaccardJoin().deduplicate(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item from ``sf_dir``. Null texts are kept."""
    return Decontaminator().clean(
        docs.select(*DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null text stays null."""
    scanned = scan_secrets(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        scanned.withColumn("text", col("redacted")), changed="size(secrets) > 0"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its chunks into sequences. Null text yields only the end token."""
    return pack_documents(docs)


def _recompute_n_chars(docs: DataFrame, changed: str) -> DataFrame:
    n_chars = when(expr(changed), length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, staging results in shared scratch tables."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        # Packing writes its own tables, so its result stays valid after these are cleaned up.
        return packing_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
