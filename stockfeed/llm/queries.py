"""Corpus queries over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockfeed.llm.alignment import align_tokens
from stockfeed.llm.exact_dedup import exact_duplicates
from stockfeed.llm.language_model import score_texts
from stockfeed.llm.mixing import mix_sources, words_taken
from stockfeed.llm.near_dedup import near_duplicates
from stockfeed.llm.neighbours import nearest_vectors
from stockfeed.llm.page_text import extract_text
from stockfeed.llm.phrases import collocations
from stockfeed.llm.pieces import encode_documents
from stockfeed.llm.quality import score_quality
from stockfeed.llm.secrets import KINDS, find_secrets
from stockfeed.llm.warc import normalise, page_records, read_records, write_archives
from stockfeed.session import cut_lineage, run_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def id_remainder(id_col: str, by: int) -> Column:
    """Remainder of the CRC-32 of the id's decimal digits, which splits ids into folds."""
    return F.crc32(F.col(id_col).cast("string")) % by


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones of two folds of three."""
    held_out = id_remainder("doc_id", 3) == 1
    scored = score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of the sources to their target weights takes."""
    mixed = words_taken(*mix_sources(read(spark, data_dir, "documents")))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to.

    ``model_path`` is by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    ``covered`` tells whether the pieces' spans reach the end of the text.
    """
    model = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_documents(read(spark, data_dir, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        (F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)) == F.col("n_bytes")).alias("covered"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model learned from six folds of seven."""
    held_out = id_remainder("doc_id", 7) == 2
    scored = score_texts(read(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scored.columns[1:])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    found = extract_text(read(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive has it: written, normalised and read back through the index."""
    folder = run_dir(spark, "archives")
    write_archives(page_records(read(spark, data_dir, "pages")), f"{folder}/streams")
    records = read_records(normalise(spark, f"{folder}/streams", folder)).select(
        "record_id",
        "record_type",
        "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    records = cut_lineage(records, "records")
    full = records.filter("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to"))
    full = cut_lineage(full.agg(*(F.first(c).alias(f"full_{c}") for c in ("payload_bytes", "payload_digest"))), "payloads")

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"<urn:page:(-?\d*):", 1).try_cast("long")

    return records.join(full, "refers_to", "left").select(
        page("record_id").alias("page_id"),
        F.coalesce("full_payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full_payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind stand in the text as it is, and where all of them are."""
    found = find_secrets(read(spark, data_dir, "documents"))
    plain = F.filter("found", lambda x: x["via"] == "")
    kinds = F.transform(plain, lambda x: x["kind"])
    counts = [(F.size(plain) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(plain), 256).alias("base_sha256"), _span_list(F.col("found")).alias("spans"), "unopened")


def _span_list(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(read(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece model line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read(spark, data_dir, "documents"), *paths)
