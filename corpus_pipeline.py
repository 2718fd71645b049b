"""From raw documents to token ids: drop poor texts and copies, mix languages, encode.

Each stage takes ``(spark, docs, folder)``; its result is written and read back
as the ``docs`` of the next.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwash.llm import exact_dedup, mixing, near_dedup, pieces, quality_model
from orderwash.llm.frames import table
from orderwash.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    return quality_model.drop_poor_documents(spark, docs, folder)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of scarce languages until the target mix is met."""
    return mixing.mix_documents(docs, table(spark, folder, "documents"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The best segmentations of each document, a row each."""
    return pieces.encode_pieces(docs, pieces.default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
