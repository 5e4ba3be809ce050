"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept. Rows are told apart by
their id and their text, so repeated or missing ids are harmless. Further
columns are kept as they are, whatever their names. A null text counts as an
empty one: it has no language and goes first. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import boilerplate, contamination, language, packing, simhash
from roadflow.session import new_run_dir
from roadflow.sources.tables import table_path


def _row_key() -> Column:
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents near enough to a language of the corpus; those without a letter go."""
    model = language.fit(docs)
    return docs.where(~language.language_of(model, F.col("text"))["rejected"])


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many documents."""
    dropped = _free_name(docs, "dropped_lines")
    cleaned = boilerplate.drop_boilerplate(docs, count_col=dropped)
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", F.when(F.col(dropped) > 0, n_chars).otherwise(F.col("n_chars"))
                              ).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    row = _free_name(docs, "row")
    groups = simhash.near_duplicates(docs.select(_row_key().alias(row), "text"), id_col=row)
    kept = groups.where(F.col(row) == F.col("component_id")).select(row).distinct()
    return (docs.withColumn(row, _row_key()).join(kept, row, "left_semi")
            .dropDuplicates([row]).select(docs.columns))


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    row = _free_name(docs, "row")
    leaks = contamination.find_leaks(docs.select(_row_key().alias(row), "text"),
                                     spark.read.parquet(table_path(sf_dir, "benchmark")), id_col=row)
    return (docs.withColumn(row, _row_key()).join(leaks.select(row).distinct(), row, "left_anti")
            .select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1,024."""
    return packing.pack_documents(docs)


STAGES = [
    ("known_language", known_language),
    ("without_boilerplate", without_boilerplate),
    ("one_of_each_group", one_of_each_group),
    ("without_leaks", without_leaks),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; return what the last one gives.

    What each stage keeps is written to a folder of this run below the shared
    checkpoint folder, where it can be inspected, and the next stage reads it.
    """
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
