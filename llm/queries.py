"""One function of (spark, tables_dir) for each operator, over its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.plans.storage import ensure_checkpoint_dir
from llm.byte_tokens import decode_ids, encode_texts
from llm.exact_copies import mark_exact_copies
from llm.hash_tree import NEXT, OWN, hash_manifest, row_digest
from llm.language_id import fit_language_models, identify_languages
from llm.mixing import mix_sources
from llm.packing import SEQUENCE_TOKENS, pack, token_pieces
from llm.personal_data import KINDS, find_personal_data, fit_potentials
from llm.repeated_text import remove_repeated_text
from llm.running import group_total
from llm.shingle_join import near_copies
from llm.site_quality import fit_classifier, site_quality
from llm.token_counts import prefix_token_counts
from llm.vector_codes import compress_vectors
from llm.vector_links import vector_links


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, and when in training."""
    mixed = mix_sources(read(spark, tables_dir, "documents"), ["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "positions").orderBy(F.get("positions", F.lit(0)).asc_nulls_last())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return sequence_index(spark, read(spark, tables_dir, "documents"))


def sequence_index(spark: SparkSession, docs: DataFrame) -> DataFrame:
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ensure_checkpoint_dir(spark)
    packed = pack(spark, pieces.checkpoint(), SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return mark_exact_copies(read(spark, tables_dir, "documents"), ["doc_id"]).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    models = fit_language_models(docs.where(~held_out))
    return identify_languages(docs, models, ["doc_id", held_out.alias("held_out")]).select("row.*", "lang_pred", "score", "rejected")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact token count of every document, and whether it exceeds a sequence."""
    counted = prefix_token_counts(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select(F.col("id").alias("doc_id"), n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_copies(spark, read(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings with the same label."""
    return vector_links(spark, read(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats, and what remains without it."""
    cut = remove_repeated_text(spark, read(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and network addresses, card and phone numbers in every document."""
    docs = read(spark, tables_dir, "documents")
    found = find_personal_data(docs, fit_potentials(docs))
    base = F.filter("spans", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [number(kind) for kind in KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and its site.

    The address of a document's page ends in the document's identifier, also with ".html" or "/"
    after it; of several pages the first address counts.  The first folder is the path.
    """
    docs, pages = read(spark, tables_dir, "documents"), read(spark, tables_dir, "pages")
    number = F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)([.]html|/)?([?#].*)?$', 1) as bigint)")
    sites = pages.groupBy(number.alias("page_of")).agg(F.min("url").alias("url")).where("page_of is not null")
    sites = sites.select("page_of", F.regexp_extract("url", "://([^/]+)", 1).alias("host"), F.regexp_extract("url", "://[^/]+/([^/?#]*)", 1).alias("path"))
    labels = read(spark, tables_dir, "labels").select(F.col("doc_id").alias("labelled"), "quality").where("quality is not null")
    classifier = fit_classifier(docs.join(labels, F.col("doc_id") == F.col("labelled")))
    ensure_checkpoint_dir(spark)
    placed = docs.select("doc_id", "text").join(sites, F.col("doc_id") == F.col("page_of"), "left")
    return site_quality(placed, classifier).withColumnRenamed("id", "doc_id")


def table_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hash tree of the documents by language, and what its root becomes where a text was tampered with.

    A third of the documents, picked by a checksum of the identifier, have their text put in lower case.
    """
    docs = read(spark, tables_dir, "documents")
    leaf = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, leaf(lower))
    found = hash_manifest(spark, docs, ["doc_id"], leaf(F.col("text")), F.col("lang"), F.col("doc_id"), tampered)
    siblings = F.replace(F.replace("proof", F.lit(OWN), F.lit("")), F.lit(NEXT), F.lit(""))
    return found.select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight bytes, with the error of that and of all embeddings with its label."""
    coded, codebooks = compress_vectors(spark, read(spark, tables_dir, "embeddings"), ["vec_id", "label"])
    entries = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    flat = coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error").checkpoint()
    digest = F.lit(hashlib.sha256(entries.encode()).hexdigest())
    return group_total(flat, "label", "error", "label_error").select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of every document under a byte-level vocabulary, and the bytes that they stand for."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    found = decode_ids(encode_texts(read(spark, tables_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return found.select(F.col("id").alias("doc_id"), F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
