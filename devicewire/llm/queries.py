"""One function per corpus query: (spark, data_dir) -> DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicewire.llm import bpe, copies, embeddings, jaccard, language, packing, personal, repeats, secrets, shards, toxicity
from devicewire.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _held_out() -> F.Column:
    """A fifth of the documents, never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models of the documents not held out."""
    docs = _documents(spark, data_dir)
    found = language.predict(docs, language.learn(docs, ~_held_out()))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return secrets.find_secrets(_documents(spark, data_dir)).drop("found", "text_key")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal.find_personal(_documents(spark, data_dir)).drop("found")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, by a model of the labels not held out."""
    docs = _documents(spark, data_dir)
    weights = toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")), ~_held_out())
    return toxicity.score(docs, weights).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return copies.exact_copies(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens."""
    return packing.pack(_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shards.balanced_shards(_documents(spark, data_dir), shards=8)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return bpe.token_digests(_documents(spark, data_dir))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return jaccard.similar_texts(_documents(spark, data_dir))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return embeddings.similar_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that stand earlier in the corpus."""
    return repeats.without_repeats(_documents(spark, data_dir))
