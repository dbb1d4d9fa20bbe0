"""From raw documents to training sequences, one operator a stage.

Each stage is a function of (spark, docs, data_dir).  What it returns is written
as Parquet and read again as the next stage's documents, so a lost executor
costs the running stage at most.

All stages take rows as they come: a null or empty text is kept once, by exact
and near dedup alike; a row without a doc_id is no near copy; repeated rows are
copies; no documents give no sequences.  Further columns are carried along,
whatever their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicewire.llm import copies, jaccard, packing, secrets, toxicity
from devicewire.llm.staging import Staging, cleared_after
from devicewire.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    weights = toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return toxicity.without_toxic(docs, weights)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts."""
    near = jaccard.similar_texts(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("id"))
    return docs.join(near, docs["doc_id"] == near["id"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret replaced by its kind in brackets."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences that hold every document left."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    stage = Staging(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for i, (_, step) in enumerate(STAGES):
        with cleared_after():
            docs = stage.table(step(spark, docs, data_dir), f"stage-{i}")
        if i:
            stage.drop(f"stage-{i - 1}")
    return docs
