"""The text operators bound to a folder of tables, with production settings.

Each function takes ``(spark, base_dir)`` and runs over whole tables and
whole texts.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peergrid.llm import (byte_pairs, html_text, language_id, line_cleaning, mixing, near_duplicates, packing, periodic_runs,
                          pseudonyms, ranked_search, toxicity, url_blocks)
from peergrid.llm.text import read_table


KEY_CONF = "spark.peergrid.pseudonym.key"


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the session's settings; a new random one if unset,
    under which pseudonyms agree within one run but not between runs."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)


def _fold(id_col: str, folds: int) -> Column:
    """A stable fold number of a row, from its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    judged = line_cleaning.quality_report(read_table(spark, base_dir, "documents"))
    return judged.select(*[c for c in judged.columns if c != "lost_share"], "lost_share")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of the fit."""
    docs = read_table(spark, base_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = language_id.learn_languages(docs.filter(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def private_data_pseudonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with pseudonyms for its personal data."""
    docs = read_table(spark, base_dir, "documents")
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark), counts_col="n_replaced")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the training mix takes from every document, and when."""
    mixed = mixing.mix_sources(read_table(spark, base_dir, "documents"), carry=["doc_id", "source"])
    return (mixed.select("row.doc_id", "size", "source_size", "target", "taken", "row.source", "positions")
            .sort(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_table(spark, base_dir, "pages"))


#: Verdicts on hosts (with their subdomains) and the paths below them.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page by the URL rules and its aliases."""
    return url_blocks.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of the fit."""
    docs = read_table(spark, base_dir, "documents")
    held_out = _fold("doc_id", 5) == 0
    model = toxicity.learn_toxicity(docs.filter(~held_out), read_table(spark, base_dir, "labels"))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of four words."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), width=4)


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark passage best."""
    return ranked_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_tokens(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Size and digests of every document's token ids and of the text that they
    decode to.  ``vocabulary`` is a rank file; by default the 50k byte-level one
    in the folder that the environment variable TOKENIZER_DIR names."""
    ranks = byte_pairs.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokenizer = byte_pairs.Tokenizer(ranks)
    ids = byte_pairs.encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer)
    both = byte_pairs.decode_ids(ids.select("doc_id", "ids"), tokenizer)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the longest one (of equally
    long ones the first), and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).drop("text")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                              (-r["period"]).alias("period"))))
    start, length, period = -best["start"], best["length"], -best["period"]
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
