"""Predefined corpus queries taking ``(spark, data_dir)``, some with reference SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from gaugeline.llm import personal_data, secrets
from gaugeline.llm.decontamination import Decontaminator
from gaugeline.llm.jaccard import JaccardJoin
from gaugeline.llm.packing import SequencePacker
from gaugeline.llm.quality import QualityRules
from gaugeline.llm.sharding import assign_shards
from gaugeline.llm.substrings import remove_repeated_passages
from gaugeline.llm.texts import normalize_whitespace, text_or_empty
from gaugeline.llm.token_store import read_token_store, write_token_store
from gaugeline.llm.tokenization import TextEncoder
from gaugeline.sources import files
from gaugeline.sources.datasets import table_path
from gaugeline.sources.scratch import new_workspace

VOCABULARY = "word_bpe_49k.json"
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_SMALL_CORPUS_BYTES = 256 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (``DOCUMENT_COLUMNS``) from ``data_dir``.

    A small corpus is repartitioned across all cores if its file count would leave half or more idle.
    """
    path = table_path(data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    if (
        2 * len(docs.inputFiles()) <= cores
        and files.size(spark, path) <= _SMALL_CORPUS_BYTES
    ):
        return docs.repartition(cores, "doc_id")
    return docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id, text``) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    results = QualityRules().apply(read_documents(spark, data_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removal_cols = ("n_lines_removed", "n_words_removed")
    return results.select("doc_id", *metric_cols, "base_failed", "kept", *removal_cols)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of known-pattern matches."""
    findings = secrets.scan_secrets(read_documents(spark, data_dir))
    return _span_report(
        findings, col("secrets"), col("secrets"), list(secrets.PATTERNS)
    )


def personal_data_findings(docs: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """Report personal data per document, using a tagger trained on ``labelled_docs``."""
    findings = personal_data.find_personal_data(
        docs, personal_data.train_tagger(labelled_docs)
    )
    regex_spans = F.filter("personal_data", lambda span: span["by_pattern"])
    return _span_report(
        findings, col("personal_data"), regex_spans, list(personal_data.PATTERNS)
    )


def _span_report(
    docs: DataFrame, spans: Column, base_spans: Column, kinds: list[str]
) -> DataFrame:
    def format_spans(arr: Column) -> Column:
        formatted = transform(
            arr, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(base_spans, lambda span: span["kind"].isin(*selected_kinds))

    return docs.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents, with the matching benchmark item and match location."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return Decontaminator().matches(docs, benchmark)


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token IDs, then read it back and summarise each document."""
    store_dir = new_workspace(spark, "tokens")
    encoder = TextEncoder.from_file(VOCABULARY, end_id=1)
    write_token_store(read_documents(spark, data_dir), store_dir, encoder)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences, returning each piece's token IDs and position."""
    return SequencePacker().pack(docs, TextEncoder.from_file(VOCABULARY, end_id=0))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_documents(spark, data_dir)).drop("ids")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    checksum = crc32(text_or_empty().cast("binary"))
    docs = read_documents(spark, data_dir).withColumn("text_crc32", checksum)
    shard_exprs = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return assign_shards(docs, n_shards=8).selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component in the near-duplicate graph."""
    components = JaccardJoin().components(read_documents(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1),
members AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-passage word count and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    digest = sha2(normalize_whitespace(text_or_empty()), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
passages AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS passage
    FROM words),
starts AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS twice FROM passages),
marked AS (
    SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
