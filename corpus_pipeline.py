"""Build packed training sequences from raw documents: filter, deduplicate (exact and near), mix and pack.

    python corpus_pipeline.py DATA_DIR OUT_DIR

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Each stage's output is written to
Parquet and read back by the next, so no stage depends on the executors of an earlier one. All stages except the last
preserve the document schema. See each stage's operator for how it handles null, empty, very long and duplicate rows
and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tailfin.llm.corpus import read_corpus_table
from tailfin.llm.exact_dedup import drop_exact_duplicates
from tailfin.llm.mixing import LANGUAGE_MIXTURE, language_classifier, mix
from tailfin.llm.near_dedup import drop_near_duplicates
from tailfin.llm.packing import pack_documents, load_training_encoder
from tailfin.llm.quality_rules import drop_low_quality
from tailfin.session import build_session
from tailfin.sources.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive or atypical of their language."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the row with the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the target language weights. If no row is in a target language, keep every row once."""
    return mix(docs, language_classifier(docs), LANGUAGE_MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. Every copy of a document is packed."""
    return pack_documents(docs, load_training_encoder())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write each output table to ``out_dir``, and return the last."""
    workspace = Workspace(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.table(name).replace(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("out_dir", help="the folder that receives each stage's table")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir).show()
