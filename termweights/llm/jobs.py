"""One function for each report over the tables of a folder, taking ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.llm import (
    exact_dedup, host_trust, html_text, language, packing, pieces, prefix_trie, quality, quality_rules, repeats, simhash, toxicity,
)
from termweights.llm.tables import fold, parked, table

END_OF_DOCUMENT = 2


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of all texts equal to its own."""
    found = exact_dedup.deduplicate(exact_dedup.land(table(spark, folder, "documents").select("doc_id", "text")))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest ``doc_id`` linked to it by near copies."""
    docs = table(spark, folder, "documents")
    prints = parked(docs.select("doc_id", simhash.fingerprints()(F.col("text")).alias("fingerprint")), "document-prints")
    # Groups are named by their distinct fingerprints, so that copies don't meet in one task.
    grouped = simhash.near_duplicates(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    named = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    components = grouped.join(named, "group").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", simhash.as_hex("fingerprint").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` tokenized and packed, each piece described by its length and checksum."""
    cut = packing.pieces(docs, tokenizer_path(), END_OF_DOCUMENT)
    lengths = cut.select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack(lengths)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents, without the fifth held out to measure it."""
    return toxicity.fit(docs, labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and the labelled documents nearest to it."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", model.scorer()(F.col("text")).alias("found"))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "found.score",
        (F.col("found.score") >= toxicity.TOXIC).cast("int").alias("predicted"), "found.nearest",
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model of the labelled documents, without the fourth held out to measure it."""
    return quality.fit(docs, labels.where(fold("doc_id", 4) != 2).select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality."""
    docs = table(spark, folder, "documents")
    model = quality_model(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", model.scorer()(F.col("text")).alias("score"))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= quality.PASS).cast("int").alias("predicted")
    )


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, and whether it passes the base rules and those of its language and source."""
    return quality_rules.apply_rules(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents outside the third held out to measure it."""
    docs = table(spark, folder, "documents")
    model = language.fit(docs.where(fold("doc_id", 3) != 1))
    found = docs.select("doc_id", model.scorer()(F.col("text")).alias("found"))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = html_text.extract(table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids with a tenth of the merges dropped, and whether they decode to its text."""
    coded = pieces.encode_documents(table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")


def run_report(docs: DataFrame) -> DataFrame:
    """Every document's longest periodic run, and digests of all its runs and of the text without repeats."""
    found = repeats.periodic_runs(docs)
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("longest", repeats.longest_run()).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat(listed, F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


#: Hosts, beginnings of paths and what happens to pages below them.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the rule that fits its address, or what the links between hosts say where none does."""
    return host_trust.judge_pages(table(spark, folder, "pages"), URL_RULES)


def trie_report(talks: DataFrame) -> DataFrame:
    """Every node of the prefix trie of gathered conversations, named by its smallest member and its depth."""
    trie = prefix_trie.build_trie(talks)
    nodes = prefix_trie.with_parents(trie.nodes).join(prefix_trie.ends_digests(trie), "node", "left")
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
