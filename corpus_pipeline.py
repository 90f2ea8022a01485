"""Pipeline from raw documents to packed training sequences; part of ``rulefold.llm``.

Each stage takes the Spark session, the previous stage's output and the data directory. Nulls,
duplicate rows, extra columns and empty tables are handled as documented by the stage's operator.
``run`` materializes each stage's output as Parquet in the shared folder for the next stage to read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm import decontamination, packing, pii, queries, simhash
from rulefold.llm.corpus import materialize_step, get_unique_column_name
from rulefold.session import release
from rulefold.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``sf_dir`` labels; keep empty texts."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster; null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text contains an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` for modified texts. No rows are dropped."""
    spans_column = get_unique_column_name(docs, "spans")
    masked_df = pii.sanitise(docs, spans_column=spans_column)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        length = F.when(F.size(spans_column) > 0, length).otherwise(F.col("n_chars"))
        masked_df = masked_df.withColumn("n_chars", length)
    return masked_df.drop(spans_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` of each document chunk and its position in a training sequence."""
    return packing.pack_pieces(queries.tokenize_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
