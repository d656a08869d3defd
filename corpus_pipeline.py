"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables. Every stage except
the last preserves its input columns. Stages checkpoint intermediate tables through ``keep``.

All stages accept texts of any length and extra columns with arbitrary names and null values. Empty
input produces empty output. Documents are ordered by id (nulls last), with ties broken by a hash
of the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.llm import near_duplicates, packing, personal_data, repeats, toxicity
from newstone.llm.tokens import get_tokenizer_path
from newstone.llm.workspace import CheckpointFn, Workspace, store


def drop_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: CheckpointFn = store
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those it flags as toxic.

    Predictions depend only on the text, so duplicate rows are kept or dropped together. Null text
    is treated as empty.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(documents, labels.filter(~toxicity.is_held_out()))
    return model.drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: CheckpointFn = store
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact or near duplicates.

    Rows with the same id and text are reduced to one. Null and blank texts never count as
    duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs, keep=keep)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: CheckpointFn = store
) -> DataFrame:
    """Remove all but the first occurrence of each long passage, dropping documents left empty.

    Null, empty and short texts are unchanged. Rows with the same id and text get the same edits.
    """
    return _refresh_char_count(repeats.remove_repeats(docs, keep=keep))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: CheckpointFn = store
) -> DataFrame:
    """Replace addresses, card and phone numbers, and similarly used identifiers with tags.

    All rows are retained, including duplicates. Null and empty texts are unchanged.
    """
    return _refresh_char_count(personal_data.redact(docs, keep=keep))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep: CheckpointFn = store
) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a packed sequence.

    Duplicate rows each produce their own chunks. Null or empty text yields only the end token id.
    """
    tokenizer_path = get_tokenizer_path(packing.VOCABULARY_FILE)
    capacity = packing.SEQUENCE_TOKENS
    chunks = packing.split_into_pieces(docs, tokenizer_path, packing.END_ID, capacity)
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")), capacity, keep=keep
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each.

    Only the final table is retained in the shared directory.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with Workspace(spark) as pipeline_workspace:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            checkpoint = (
                store if stage_number == len(STAGES) else pipeline_workspace.store
            )
            with Workspace(spark) as stage_workspace:
                docs = checkpoint(stage(spark, docs, sf_dir, stage_workspace.store))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists, keeping the old value where the text is null."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
