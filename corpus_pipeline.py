"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to a folder's documents.  Every stage is written to the shared
checkpoint folder before the next one reads it, so a lost executor costs one stage at most.
All stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm import exact_dedup, mixing, near_duplicates, packing, quality_model
from schedlens.llm.common import documents, fold, join_measured, keep, labels


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return join_measured(docs, keep(ids.select("doc_id").distinct(), "dropped"), ["doc_id"], "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model, fitted on the labelled ones, rejects."""
    x = keep(quality_model.document_statistics(docs), "statistics")
    model = quality_model.fit(x.join(labels(spark, sf_dir, "quality"), "doc_id"))
    return _without(docs, quality_model.score(x, model).filter("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest original of texts that differ in white space only."""
    found = keep(exact_dedup.deduplicate(docs, fold("doc_id", 2) == 0), "exact-groups")
    repeated = found.filter("kept").groupBy("doc_id").count().filter("count > 1").limit(1).count()
    return _without(docs.dropDuplicates(["doc_id", "text"]) if repeated else docs, found.filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs).filter("doc_id <> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents, each once at most, so that four fifths of the tokens meet the target weights."""
    used = mixing.mix(docs, share=0.8, max_epochs=1.0).filter("copies > 0").select("doc_id").distinct()
    return join_measured(docs, keep(used, "chosen"), ["doc_id"], "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens; one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
