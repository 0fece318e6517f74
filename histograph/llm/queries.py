"""One query per operator: it applies the operator to a whole table and reports per document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histograph.llm import hmm, licenses, mixing, neighbours, packing, quality, resampling, simhash, substrings
from histograph.llm.text import few_rows
from histograph.llm.tokens import tokenizer_spec
from histograph.sources.tables import read_table

#: Notices whose exact places are counted.
EXACT_PHRASES = ["cc by", "general public license", "all rights reserved"]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_spec())


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the smallest id of its group of near copies."""
    groups = simhash.near_copies(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def _kept_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        texts, kept = ([(x or b"").split() for x in batch.column(i).cast(pa.binary()).to_pylist()] for i in (1, 2))
        columns = [pa.array([len(x) for x in texts]), pa.array([len(x) - len(y) for x, y in zip(texts, kept)])]
        digests = pa.array([hashlib.sha256(b" ".join(x)).hexdigest() for x in kept])
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns, digests], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a digest of the others."""
    kept, name = substrings.cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    return kept.select("doc_id", "text", name).mapInArrow(_kept_words, schema)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents, in which epochs, make up a mixture that lifts small sources."""
    mixed, epoch = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", mixing.text_form(F.col("text")).alias("domain"), "lang", "source", epoch)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of each document: exact standard phrases, and all labels with small errors allowed."""
    found = licenses.scan(read_table(spark, data_dir, "documents"))
    exact = F.filter("matches", lambda m: m.notice.isin(*EXACT_PHRASES) & (m.errors == 0))
    starts = F.transform(F.col("exact"), lambda m: m.first_word)

    def labels(matches: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(F.col(matches), lambda m: m.label))), ",")

    closeness = F.transform("matches", lambda m: 1 - m.errors / F.length(m.notice))
    return found.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("exact").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"), "matches",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draw of documents that resemble those labelled as good."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    return quality.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability by a language model that never saw a seventh of them."""
    docs = read_table(spark, data_dir, "documents")
    return hmm.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
