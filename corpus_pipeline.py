"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the label and benchmark tables. All stages but the last
preserve the input columns. Every stage accepts empty input, texts of any length and extra columns
of any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.llm.decontamination import drop_contaminated
from tallygate.llm.jobs import train_toxicity_model, pack_for_training
from tallygate.llm.line_dedup import drop_repeated_lines
from tallygate.llm.near_dedup import drop_near_duplicates
from tallygate.llm.tables import Corpus
from tallygate.storage import Workspace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity probability above 0.5. Null text is scored as an empty string."""
    return train_toxicity_model(Corpus(spark, sf_dir)).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left empty as a result.

    ``n_chars`` is recomputed if present. Null and blank texts are kept, and duplicate rows get the
    same result.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap).

    Duplicate rows are kept once. Rows with no words or no ID are not clustered.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a training sequence.

    Null or empty text is encoded as a single end-of-sequence token.
    """
    return pack_for_training(docs).pieces()


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = Corpus(spark, sf_dir).documents
    with Workspace(spark, "corpus-pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
