"""Pipeline that turns raw documents into token ids for training.

The stages filter toxic documents, remove near duplicates, redact secrets, mix sources and tokenize.
Each stage reads the materialized output of the previous one, so a failure does not recompute
earlier stages. Every stage except the last preserves its input columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from billwarden.llm.bpe import ByteBpe
from billwarden.llm.documents import pack_doc_struct, unpack_doc_struct
from billwarden.llm.mixing import MixTarget, mix_sources
from billwarden.llm.queries import (
    BPE_FILE,
    read_table,
    train_severity_model,
    resolve_vocabulary_path,
)
from billwarden.llm.secret_scan import BlobLedger
from billwarden.llm.simhash import drop_near_duplicates
from billwarden.sources.storage import escape_glob, new_run_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIX_TARGET = MixTarget(entropy=0.95, max_epochs=4, budget=1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels. Keep null and empty texts."""
    return train_severity_model(spark, sf_dir).drop_toxic(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to the lowest id per SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars``. Rows without secrets are unchanged."""
    ledger = BlobLedger(spark, new_run_folder(spark, "secrets"))
    redacted = ledger.redact(
        pack_doc_struct(docs, doc_id=col("doc_id"), text=col("text"))
    )
    text_changed = col("text") != col("doc.text")
    n_chars = when(text_changed, length("text")).otherwise(col("doc.n_chars"))
    return unpack_doc_struct(redacted, text=col("text"), n_chars=n_chars)


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample small ones. Null counts as a separate source."""
    sampling_columns = {name: col(name) for name in ("doc_id", "text", "source")}
    return unpack_doc_struct(
        mix_sources(pack_doc_struct(docs, **sampling_columns), MIX_TARGET)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` and a checksum of the decoded text. Null and empty texts have no tokens."""
    tokenizer = ByteBpe.from_file(resolve_vocabulary_path(BPE_FILE))
    decoded = tokenizer.decode(pack_doc_struct(tokenizer.encode(docs), ids=col("ids")))
    return unpack_doc_struct(decoded, decoded_sha256=sha2("text", 256))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_by_temperature),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    run_folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(
            escape_glob(f"{run_folder}/{name}")
        )
    return docs
