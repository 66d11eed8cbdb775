"""Jobs over a folder of text tables: each applies one operator and reports its result per row.

The reports carry digests of texts and spans rather than the texts, so that two runs,
or a run and a reference, can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm import (
    byte_pair,
    decontamination,
    exact_dedup,
    page_text,
    personal_data,
    quality_model,
    repeated_passages,
    secret_scan,
    similarity_join,
    url_filter,
    vector_codes,
)
from queuelens.session import materialize
from queuelens.sources.tables import read_table

#: Which sites and sections pages are taken from.
PAGE_RULES_SQL = """
SELECT * FROM VALUES
  ('org', '/', 'allow'),
  ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'),
  ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    found = decontamination.find_benchmark_passages(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def held_out() -> Column:
    """Documents whose labels are kept for testing: one in five, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document, under a model that has not seen the held-out labels."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").filter(~held_out())
    scored = quality_model.score(docs, quality_model.train(docs, labels), ["doc_id"])
    return scored.select("row.doc_id", "score").select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality_model.GOOD_SCORE).cast("int").alias("predicted"),
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of one another, and which one of them stays."""
    return exact_dedup.find_copies(read_table(spark, root, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and how many documents it is linked to."""
    return similarity_join.find_near_copies(read_table(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has, with digests of its token ids and of the text decoded from them."""
    return byte_pair.round_trip(read_table(spark, root, "documents"), ["doc_id"]).select(
        "row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), spark.sql(PAGE_RULES_SQL))


def _span_list(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many credentials each document holds, and where."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("formats", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in secret_scan.FORMATS),
        F.sha2(_span_list("formats"), 256).alias("base_sha256"),
        _span_list(F.array_sort(F.concat("formats", "random"))).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    kinds = F.lit([*personal_data.EXACT_KINDS, *personal_data.LOOSE_KINDS])

    def named(spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    found = found.select("doc_id", named("exact").alias("exact"), named("loose").alias("loose"))

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.EXACT_KINDS),
        F.sha2(_span_list("exact"), 256).alias("base_sha256"),
        _span_list(F.concat("exact", "loose")).alias("spans"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    return page_text.extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document belong to passages that stand elsewhere too, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select(
        "row.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """The code of each vector, its squared error, that of all vectors with its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(read_table(spark, root, "embeddings"))
    coded = materialize(coded, "vector-codes").select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    coded = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    digest = F.lit(vector_codes.books_digest(books))
    return coded.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
