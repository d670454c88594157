"""From raw documents to token ids, in stages that each work on the whole
output of the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.byte_pairs import encode_texts, tokenizer_file
from skyledger.llm.decontamination import without_passages
from skyledger.llm.near_copies import without_near_copies
from skyledger.llm.quality_grades import fit_grades, good_documents, graded
from skyledger.llm.scratch import Scratch
from skyledger.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably poor or toxic."""
    return good_documents(docs, fit_grades(docs, graded(read_table(spark, sf_dir, "labels"))))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the SHA-256 digest of the
    bytes that they decode to, which is that of the text."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, path, results=("ids", "n_tokens", "decoded_sha256"))


STAGES = [
    ("quality selection", keep_good),
    ("near-copy removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("byte-level BPE encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of one folder. Each stage's result is
    written to shared storage and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark, "pipeline") as scratch:
        for name, stage in STAGES:
            docs = scratch.store(stage(spark, docs, sf_dir), name.replace(" ", "_"), keep=stage is STAGES[-1][1])
    return docs
