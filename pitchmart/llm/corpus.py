"""Corpus table reader and document transformations shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from pitchmart.sources.scratch import materialize_with_metrics

# Maximum row count for a broadcast, assuming only a few numeric columns per row.
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality) or ``benchmark`` (item_id, text)."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, the only columns the operators read."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one ``(doc_id, text)`` row per non-null id, keeping the maximum text among duplicates."""
    valid_df = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    duplicate_ids, metrics = materialize_with_metrics(
        valid_df.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
        ids="count(1)",
    )
    if not metrics["ids"]:
        return valid_df
    duplicate_ids = broadcast_if_small(duplicate_ids, metrics["ids"])
    deduped_df = (
        valid_df.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return valid_df.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduped_df)


def with_text(df: DataFrame, text: Column, columns: Column | str = "*") -> DataFrame:
    """Select ``columns`` with ``text`` replaced. If ``n_chars`` is present, recompute it where the text changed."""
    nested_df = df.select(struct(columns).alias("old"), text.alias("text"))
    schema = nested_df.schema["old"].dataType
    updated_row = col("old").withField("text", col("text"))
    if "n_chars" in schema.names:
        n_chars = expr("if(text <=> old.text, old.n_chars, length(text))")
        updated_row = updated_row.withField(
            "n_chars", n_chars.cast(schema["n_chars"].dataType)
        )
    return nested_df.select(updated_row.alias("new")).select("new.*")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most ``BROADCAST_ROWS`` rows to avoid a shuffle join."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df
