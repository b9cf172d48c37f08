"""Turn raw documents into training sequences: filter, deduplicate, mask, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.common import stored, table
from tripyard.llm.mixing import mixed_documents
from tripyard.llm.packing import pack
from tripyard.llm.personal_data import mask_personal_data
from tripyard.llm.quality_rules import keep_good
from tripyard.llm.simhash import keep_first
from tripyard.llm.vocabulary import Vocabulary


def drop_bad(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules keep; the rules are learned from the labels of ``docs``."""
    return keep_good(docs, table(spark, base, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_first(docs)


def mask_private(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with personal data masked and their lengths up to date."""
    return mask_personal_data(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for: not at all, once or twice."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences of the permitted lengths that hold all documents."""
    return pack(docs, Vocabulary(spark))


#: Each stage reads what the one before it kept; all but the last return the columns of documents.
STAGES = [
    ("quality rules", drop_bad),
    ("near copies", drop_near_copies),
    ("personal data", mask_private),
    ("source mix", mix_sources),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
