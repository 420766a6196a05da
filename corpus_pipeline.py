"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. All stages
except the last preserve the input schema, and update ``n_chars`` when the text changes. The first
two stages drop rows with null or empty text or a null id; later stages pass such rows through when
run on their own. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, max_by, struct, to_json, when

from marquee.functions.sql import quoted
from marquee.llm.chunks import get_tokenizer_path
from marquee.llm.decontamination import find_contamination
from marquee.llm.frames import (
    checkpoint,
    has_duplicate_ids,
    repartition_for_parallelism,
)
from marquee.llm.jaccard import JaccardJoin
from marquee.llm.packing import pack_documents
from marquee.llm.quality import apply_quality_rules
from marquee.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SEQUENCE_TOKENS
from marquee.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    redact_text,
    train_randomness_model,
)


def keep_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or mostly stripped documents."""
    evaluated_df = apply_quality_rules(_stash_columns(docs, "source"))
    return _restore_columns(evaluated_df.filter("kept"), docs, col("clean_text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Rows that share an id are deduplicated first, keeping the one whose text sorts last.
    """
    df = _stash_columns(docs)
    if has_duplicate_ids(docs):
        max_row = max_by(struct("text", "others"), struct("text", to_json("others")))
        deduped_df = df.groupBy("doc_id").agg(max_row.alias("row"))
        df = checkpoint(deduped_df.select("doc_id", "row.*"))
    return _restore_columns(
        JaccardJoin(df).components().filter("doc_id = component_id"), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    scanned_df = find_contamination(_stash_columns(docs), benchmark_df)
    return _restore_columns(scanned_df.filter("NOT contaminated"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder, without dropping any documents."""
    model = train_randomness_model(generate_labelled_samples(docs))
    return _restore_columns(
        find_secrets(_stash_columns(docs), model), docs, redact_text()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(
        repartition_for_parallelism(docs),
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


STAGES = [
    ("quality_rules", keep_quality_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def _stash_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs, saving non-text columns in a struct so it can't overwrite them."""
    others = struct(*(col(quoted(name)) for name in docs.columns if name != "text"))
    return repartition_for_parallelism(docs).select(
        "doc_id", "text", *required_cols, others.alias("others")
    )


def _restore_columns(
    stashed_df: DataFrame, docs: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Restore the schema of ``docs`` from the stashed columns, optionally replacing the text."""
    col_exprs = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if new_text is not None:
        stashed_df = stashed_df.withColumn("new_text", new_text)
        is_unchanged = col("new_text").eqNullSafe(col("text"))
        n_chars = when(is_unchanged, col_exprs.get("n_chars")).otherwise(
            length("new_text")
        )
        col_exprs |= {"text": col("new_text"), "n_chars": n_chars}
    return stashed_df.select(*(col_exprs[name].alias(name) for name in docs.columns))
