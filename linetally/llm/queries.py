"""Named queries over whole corpus tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import (
    decontamination,
    exactdedup,
    filteraudit,
    mixing,
    pseudonyms,
    repeats,
    secrets,
    setsketch,
    simhash,
    toxicity,
    warc,
    whitening,
)
from linetally.storage import fresh_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of which, blanks aside."""
    return exactdedup.copy_groups(_table(spark, tables_dir, "documents"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_report(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and the similarity of each."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from every document so that sources come to their target shares."""
    return mixing.mix(_table(spark, tables_dir, "documents"))


def _held_out(doc_id: str = "doc_id") -> Column:
    """A third of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """The model learned from the labelled documents that are not held out."""
    return toxicity.fit(docs, _table(spark, tables_dir, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was held out from training."""
    docs = _table(spark, tables_dir, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(spark, docs, tables_dir))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    groups = simhash.near_copy_groups(_table(spark, tables_dir, "documents"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as web archives and read back, equal payloads stored once."""
    folder = fresh_path(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.page_records(warc.read_archives(spark, folder))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms, and where these stand.

    The key comes from the session's ``spark.linetally.pseudonymKey``. Without one a
    new key is drawn for the run, so that nobody can undo or repeat it.
    """
    key = spark.conf.get("spark.linetally.pseudonymKey", None) or token_hex(32)
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, key.encode()[:64])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in earlier passages of twenty words, and a digest of the rest."""
    kept = repeats.without_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest uncorrelated components of every embedding.

    The exact ``deviation`` is null where it does not fit into 64 bits, which takes millions of vectors.
    """
    found = whitening.whiten(_table(spark, tables_dir, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text filter removes from each language, in every order of the filters."""
    return filteraudit.audit(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents with mostly the same five-word shingles that each document belongs to; the first stays."""
    groups = setsketch.similar_groups(_table(spark, tables_dir, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
