"""Queries that apply the corpus operators to full tables. Each takes ``(spark, data_dir)``.

``data_dir`` contains the tables as ``<name>.parquet``. Archives and ledgers are written to new
directories under ``spark.checkpoint.dir``. Vocabulary files are read from ``TOKENIZER_DIR``.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from billwarden.llm import warc
from billwarden.llm.bpe import ByteBpe
from billwarden.llm.mixing import mix_sources
from billwarden.llm.neighbours import BinaryQuantizedIndex
from billwarden.llm.repeats import find_repeats
from billwarden.llm.secret_scan import BASE_RULES, BlobLedger
from billwarden.llm.simhash import group_near_duplicates
from billwarden.llm.toxicity import SeverityModel
from billwarden.scaling.partitions import repartition_small_scan
from billwarden.sources.storage import escape_glob, new_run_folder

BPE_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few files to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on the documents labelled toxic or non-toxic in ``labels``."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return SeverityModel.train(read_table(spark, data_dir, "documents"), labels)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked by Hamming distance <= 2."""
    return group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, radius=2
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every passage of 50 or more words that also occurs elsewhere in the corpus."""
    return find_repeats(read_documents(spark, data_dir), min_words=50)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity and flag toxicity probabilities of 0.5 or more."""
    scored_df = train_severity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    is_toxic = (col("toxicity") >= 0.5).alias("is_toxic")
    return scored_df.select(
        "doc_id", "expected_severity", "grade", "toxicity", is_toxic
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix, targeting 95% of the entropy of uniform source weights."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id",
        "source",
        "source_weight",
        "epoch",
        "n_tokens",
        "token_offset",
        "mix_position",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return BinaryQuantizedIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % 100 == 0), k=10
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and return the records read back from them."""
    chunks = warc.build_page_chunks(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    files = warc.write_archives(
        chunks, new_run_folder(spark, "archives"), in_order=True
    )
    records = warc.resolve_page_records(warc.read_chunks(files))
    if corrupt_record := records.where("error IS NOT NULL").first():
        raise OSError(
            f"an archive did not come back as it was written: {corrupt_record.error}"
        )
    return records.drop("record_id", "error")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, with counts and a checksum of the base rule findings."""
    ledger = BlobLedger(spark, new_run_folder(spark, "secrets"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer = ByteBpe.from_file(resolve_vocabulary_path(BPE_FILE))
    encoded_df = tokenizer.encode(read_documents(spark, data_dir), packed=True)
    checksummed_df = encoded_df.withColumn("ids_sha256", sha2("packed", 256)).drop(
        "packed"
    )
    return tokenizer.decode(checksummed_df).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("text", 256).alias("decoded_sha256")
    )
