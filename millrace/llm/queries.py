"""Predefined queries that apply each corpus operator to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import LeakSearch
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.language_id import LanguageModel
from millrace.llm.license_templates import FAMILY_NAMES, TEMPLATES
from millrace.llm.licenses import scan_licenses
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.mixing import cycling_weights, mix_sources
from millrace.llm.quality import assess_quality
from millrace.llm.substring_dedup import SubstringDedup
from millrace.llm.tables import SOURCE_WEIGHTS, read_corpus_table, read_documents
from millrace.llm.toxicity import ToxicityModel


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    marked_df = LeakSearch().mark(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return marked_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_min("leaks.edit_distance").alias("edit_distance"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix whose source weights cycle through 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, cycling_weights(docs, SOURCE_WEIGHTS)).usage()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped, and a hash of the remaining text."""
    deduped_df = remove_repeated_lines(read_documents(spark, data_dir))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents sharing 80% of its word 5-grams."""
    return JaccardJoin().classes(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    stats = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id", *stats, "base_failed", "kept", "distance"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and span counts for duplicate 200-byte substrings, and a hash of what remains."""
    n_kept = F.octet_length("kept_bytes").cast("bigint")
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return (
        SubstringDedup()
        .remove(read_documents(spark, data_dir))
        .select(
            "doc_id",
            (n_kept + n_removed).alias("n_bytes"),
            n_removed.alias("n_removed"),
            F.size("removed").cast("bigint").alias("n_spans"),
            F.sha2("kept_bytes", 256).alias("kept_sha256"),
        )
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions the four base license families, and all of its license labels."""

    def concat_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "licenses",
        lambda match: match.template.isin(*map(TEMPLATES.index, FAMILY_NAMES)),
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        concat_labels(base_matches).alias("base_labels"),
        concat_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained with one of five label folds held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    prediction = (F.col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using centroids fitted with one of four folds held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    predictions_df = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``. Rows with a null id get no fold and are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
