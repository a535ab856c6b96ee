"""Preparation of a training corpus: filter, deduplicate, mix and encode ``documents``.

``run(spark, folder)`` applies the stages in order. Each stage is written as Parquet into a
fresh folder below ``spark.checkpoint.dir`` and read again as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwear.llm.line_runs import drop_repeated_runs
from fleetwear.llm.mixing import repeat_to_mix
from fleetwear.llm.near_duplicates import drop_near_duplicates
from fleetwear.llm.quality import keep_good_documents
from fleetwear.llm.subwords import encode_documents, load_pieces
from fleetwear.llm.texts import read_table
from fleetwear.session import stage_table


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules, from hosts that do."""
    return keep_good_documents(docs)


def remove_line_runs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of repeated line runs out of the texts."""
    return drop_repeated_runs(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from each source up to its share of the token budget."""
    return repeat_to_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts of the mix as subword ids."""
    return encode_documents(docs, load_pieces())


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", remove_line_runs),
    ("near dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
