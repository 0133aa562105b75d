"""CLI for corpus jobs. Each subcommand reads one directory and writes a new one."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from gaugeline.cli.options import add_command
from gaugeline.llm import token_counts
from gaugeline.llm.decontamination import Decontaminator
from gaugeline.llm.jaccard import JaccardJoin
from gaugeline.llm.packing import SequencePacker, assemble_sequences
from gaugeline.llm.personal_data import redact_personal_data, train_tagger
from gaugeline.llm.quality import QualityRules
from gaugeline.llm.secrets import scan_secrets
from gaugeline.llm.sharding import assign_shards, write_shards
from gaugeline.llm.substrings import remove_repeated_passages
from gaugeline.llm.token_store import read_token_store, write_token_store
from gaugeline.llm.tokenization import TextEncoder
from gaugeline.session import build_session
from gaugeline.sources import files


def quality(spark: SparkSession, options: Namespace) -> None:
    """Remove boilerplate lines and partition the documents into kept=true and kept=false."""
    rules = QualityRules(options.host, options.max_documents, options.max_share)
    rules.apply(spark.read.parquet(options.input)).write.partitionBy("kept").parquet(
        options.output
    )


def near_copies(spark: SparkSession, options: Namespace) -> None:
    """Keep one document per near-duplicate group, or list the groups or similar pairs."""
    join = JaccardJoin(options.shingle_words, options.percent)
    operations = {
        "kept": join.deduplicate,
        "groups": join.components,
        "pairs": join.pairs,
    }
    operations[options.result](spark.read.parquet(options.input)).write.parquet(
        options.output
    )


def passages(spark: SparkSession, options: Namespace) -> None:
    """Remove passages that occur more than once."""
    docs = spark.read.parquet(options.input)
    remove_repeated_passages(docs, options.window).write.parquet(options.output)


def decontaminate(spark: SparkSession, options: Namespace) -> None:
    """Drop documents that contain a benchmark item, or list the matches."""
    decontaminator = Decontaminator(min_share=options.min_share)
    operations = {"kept": decontaminator.clean, "matches": decontaminator.matches}
    docs = spark.read.parquet(options.input)
    benchmark = spark.read.parquet(options.benchmark)
    operations[options.result](docs, benchmark).write.parquet(options.output)


def secrets(spark: SparkSession, options: Namespace) -> None:
    """Redact keys and passwords, and record their locations."""
    scanned = scan_secrets(
        spark.read.parquet(options.input), replacement=options.replacement
    )
    scanned.withColumn("text", scanned["redacted"]).drop("redacted").write.parquet(
        options.output
    )


def personal_data(spark: SparkSession, options: Namespace) -> None:
    """Redact PII with a tagger trained on labeled rows, and record its locations."""
    tagger = train_tagger(spark.read.parquet(options.labelled))
    docs = spark.read.parquet(options.input)
    redact_personal_data(docs, tagger, options.replacement).write.parquet(
        options.output
    )


def pack(spark: SparkSession, options: Namespace) -> None:
    """Tokenize the documents and pack them into training sequences."""
    docs = spark.read.parquet(options.input)
    segments = SequencePacker(options.capacity).pack(docs, _encoder(options))
    assemble_sequences(segments).write.parquet(options.output)


def shard(spark: SparkSession, options: Namespace) -> None:
    """Assign documents to shards, keeping identical texts in the same shard."""
    docs = spark.read.parquet(options.input)
    sharded = assign_shards(docs, capacity=options.capacity, n_shards=options.shards)
    write_shards(sharded, options.output)


def store_tokens(spark: SparkSession, options: Namespace) -> None:
    """Tokenize the documents and write them to a compressed token store."""
    write_token_store(
        spark.read.parquet(options.input), options.output, _encoder(options)
    )


def read_tokens(spark: SparkSession, options: Namespace) -> None:
    """Decode a token store into a table of token ids per document."""
    read_token_store(spark, options.input).write.parquet(options.output)


def count_tokens(spark: SparkSession, options: Namespace) -> None:
    """List the start offset and length of every document in a directory of flat token files."""
    format_args = options.separator, options.dtype, options.header_bytes, options.names
    token_counts.count_tokens(spark, options.input, *format_args).write.parquet(
        options.output
    )


def _encoder(options: Namespace) -> TextEncoder:
    """Build an encoder that treats special-token strings as plain text, as input is untrusted."""
    return TextEncoder(
        options.tokenizer.read_text("utf-8"), options.end_id, plain_specials=True
    )


def _add_job(
    subparsers, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    parser = add_command(subparsers, handler)
    parser.add_argument("input", help="folder or file to read")
    parser.add_argument("output", help="new folder for the result")
    return parser


def _add_cleaning_commands(subparsers) -> None:
    add_arg = _add_job(subparsers, quality).add_argument
    add_arg(
        "--host", default=QualityRules.host, help="column that names a document's site"
    )
    limit_help = (
        "a line in more than this {} of a host's documents may be boilerplate".format
    )
    add_arg(
        "--max-documents",
        type=int,
        default=QualityRules.max_documents,
        help=limit_help("number"),
    )
    add_arg(
        "--max-share",
        type=float,
        default=QualityRules.max_share,
        help=limit_help("share"),
    )

    add_arg = _add_job(subparsers, near_copies).add_argument
    add_arg(
        "--result",
        choices=("kept", "groups", "pairs"),
        default="kept",
        help="what to write",
    )
    add_arg(
        "--shingle-words",
        type=int,
        default=JaccardJoin.shingle_words,
        help="words in a shingle",
    )
    add_arg(
        "--percent",
        type=int,
        default=JaccardJoin.percent,
        help="least similarity of a link",
    )

    add_arg = _add_job(subparsers, passages).add_argument
    add_arg(
        "--window",
        type=int,
        default=35,
        help="words in the shortest passage that is cut",
    )

    add_arg = _add_job(subparsers, decontaminate).add_argument
    add_arg("--benchmark", required=True, help="table of item_id, text")
    add_arg(
        "--result", choices=("kept", "matches"), default="kept", help="what to write"
    )
    add_arg(
        "--min-share",
        type=float,
        default=Decontaminator.min_share,
        help="of an item, to match",
    )

    add_arg = _add_job(subparsers, secrets).add_argument
    add_arg("--replacement", default="[SECRET]", help="what stands in for a secret")

    add_arg = _add_job(subparsers, personal_data).add_argument
    add_arg(
        "--labelled",
        required=True,
        help="table of text and spans, each kind, start, end",
    )
    add_arg("--replacement", default="[PERSONAL]", help="what stands in for a find")


def _add_output_commands(subparsers) -> None:
    pack_parser = _add_job(subparsers, pack)
    store_parser = _add_job(subparsers, store_tokens)
    pack_parser.add_argument(
        "--capacity", type=int, default=SequencePacker.capacity, help="in tokens"
    )
    for add_arg in (pack_parser.add_argument, store_parser.add_argument):
        add_arg(
            "--tokenizer",
            type=Path,
            required=True,
            help="JSON file of the tokenizers library",
        )
        add_arg("--end-id", type=int, required=True, help="id that ends each document")

    add_arg = (
        _add_job(subparsers, shard)
        .add_mutually_exclusive_group(required=True)
        .add_argument
    )
    add_arg(
        "--capacity", type=int, help="fill as few shards of this many bytes as possible"
    )
    add_arg("--shards", type=int, help="make this many shards of near equal size")

    _add_job(subparsers, read_tokens)

    add_arg = _add_job(subparsers, count_tokens).add_argument
    add_arg("--separator", type=int, required=True, help="id that ends each document")
    add_arg("--dtype", default="<u2", help="NumPy type of an id")
    add_arg(
        "--header-bytes", type=int, default=0, help="bytes before a file's first id"
    )
    add_arg("--names", default="*.bin", help="pattern of the files' names")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a Spark session if none is given."""
    parser = ArgumentParser(
        "gaugeline.llm", description="Prepare text corpora for training."
    )
    parser.add_argument(
        "--master", help="Spark master, where spark-submit doesn't set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_cleaning_commands(subparsers)
    _add_output_commands(subparsers)
    options = parser.parse_args(argv)
    spark = spark or build_session(options.master)
    # Fail fast if the output exists, since a job does most of its work before the first write.
    if files.exists(spark, options.output):
        parser.error(f"the output must be a new folder: {options.output}")
    try:
        options.run(spark, options)
    except FileNotFoundError as error:
        parser.error(str(error))
