"""Jobs that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text), each stored as ``<name>.parquet``. Jobs that train a model hold out one fold of the
documents and flag it in their output, so the output can be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import contamination
from millrace.llm.exact_dedup import exact_duplicates
from millrace.llm.language import LanguageModel, identify_language
from millrace.llm.licenses import scan_licenses
from millrace.llm.mixing import MixConfig, plan_mix
from millrace.llm.near_dedup import near_duplicates
from millrace.llm.near_links import SimilarityConfig
from millrace.llm.quality import QualityModel, score_quality
from millrace.llm.secret_scan import BASE_RULES, find_secrets
from millrace.llm.toxicity import ToxicityModel, score_toxicity
from millrace.llm.training import in_fold
from millrace.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

TRAINING_MIX = MixConfig(weights=(3, 1, 2), total=1.5, max_copies=2)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _format_structs(structs: Column | str, *fields: str) -> Column:
    """Format an array of structs as ``a:b,a:b``."""
    return F.array_join(
        F.transform(structs, lambda x: F.concat_ws(":", *(x[name] for name in fields))),
        ",",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix.

    Source weights cycle through 3, 1, 2, and the total target is 1.5 times the corpus size. Each document is
    sampled at most twice.
    """
    return plan_mix(read_corpus_table(spark, data_dir), TRAINING_MIX)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and flag an overlap of 5% or more."""
    report = contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's highest-coverage license, all detected licenses and their spans."""
    best_match = F.array_min(
        F.transform(
            "matches", lambda match: F.struct(-match.coverage, match.alias("match"))
        )
    ).match
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        best_match.license.alias("license"),
        F.coalesce(best_match.coverage, F.lit(0.0)).alias("coverage"),
        F.array_join("licenses", ",").alias("licenses"),
        _format_structs("matches", "license", "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and toxic spans, using a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = ToxicityModel.fit(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        _format_structs("spans", "start", "end").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates by linking documents that share at least 85% of their five-word shingles.

    ``kept`` is true for every row whose ``doc_id`` equals its ``component_id``, even if that id is repeated.
    """
    groups = near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(percent=85)
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using a model trained on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    model = QualityModel.fit(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    scores = score_quality(docs, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.7) AS predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document, with counts and a span digest for the three base rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            _format_structs(filter_spans(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs("spans", "kind", "start", "end").alias("spans"),
    )


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked using the crawl rules, falling back to the URL blocklist."""
    return classify_urls(pages, blocklist, URL_RULES)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ``pages`` (page_id, url) using the crawl rules, falling back to the ``blocklist`` (url) table."""
    return url_verdicts(
        read_corpus_table(spark, data_dir, "pages"),
        read_corpus_table(spark, data_dir, "blocklist"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep in each group."""
    return exact_duplicates(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    languages = identify_language(docs, LanguageModel.fit(docs.filter(~held_out)))
    return languages.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
