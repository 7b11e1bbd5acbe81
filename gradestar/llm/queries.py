"""Entry points that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.llm.corpus import read, tokenizer_path
from gradestar.llm.decontamination import flag_contaminated
from gradestar.llm.extraction import extract_main_text, fit_token_weights
from gradestar.llm.jaccard import JaccardJoin
from gradestar.llm.licenses import scan_licenses
from gradestar.llm.nearest import NeighbourSearch
from gradestar.llm.packing import pack_pieces
from gradestar.llm.quality import QualityModel, fit_quality_model
from gradestar.llm.sharding import assign_shards, document_size, text_shuffle_key
from gradestar.llm.token_counts import count_tokens
from gradestar.llm.token_pieces import tokenize_into_pieces
from gradestar.llm.toxicity import ToxicityModel, fit_toxicity_model
from gradestar.llm.training import HoldoutFold

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"

# Scores at or above this threshold are classified as positive.
DECISION_THRESHOLD = 0.3
QUALITY_FOLD = HoldoutFold(folds=5, remainder=0)
TOXICITY_FOLD = HoldoutFold(folds=4, remainder=2)

# DuckDB reference implementation of :func:`near_duplicate_groups`, for validating results on small datasets.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first:first + 2], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS first FROM split WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each tokenised document piece in the packed training sequences."""
    return build_packing_manifest(read(spark, data_dir, "documents"), tokenizer_dir)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    pages = read(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_token_weights(pages))
    return texts.select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot in shuffled order, balancing the shards by byte size."""
    manifest = read(spark, data_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        text_shuffle_key().alias("key"),
    )
    sharded = assign_shards(
        manifest, F.col("key"), F.col("size"), F.col("doc_id"), shards
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained with one of four folds held out."""
    return _predict_labels(
        read(spark, data_dir, "documents"),
        build_toxicity_model(spark, data_dir).score(),
        TOXICITY_FOLD,
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in each document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign each document to a near-duplicate group based on the Jaccard similarity of word shingles."""
    return JaccardJoin(read(spark, data_dir, "documents"), width, threshold).groups()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for a few word substitutions."""
    return flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, using a model trained with one of five folds held out."""
    return _predict_labels(
        read(spark, data_dir, "documents"),
        build_quality_model(spark, data_dir).score(),
        QUALITY_FOLD,
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length ``limit``."""
    token_counts = count_tokens(
        read(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    over_limit = F.col("n_tokens") > limit
    return token_counts.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each embedding whose id is a multiple of ``query_step``."""
    vectors = read(spark, data_dir, "embeddings")
    return NeighbourSearch(
        vectors, vectors.filter(F.col("vec_id") % query_step == 0), k
    ).neighbours()


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents, replacing each piece's token ids with a checksum to avoid storing or shuffling them."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier. Size class is the only metadata feature; language and source are excluded."""
    labels = QUALITY_FOLD.training_labels(read(spark, data_dir, "labels"), "quality")
    size_class = F.floor(F.log2(document_size()))
    return fit_quality_model(
        read(spark, data_dir, "documents"), labels, metadata=[size_class]
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = TOXICITY_FOLD.training_labels(read(spark, data_dir, "labels"), "toxic")
    return fit_toxicity_model(read(spark, data_dir, "documents"), labels)


def _predict_labels(docs: DataFrame, score: Column, fold: HoldoutFold) -> DataFrame:
    scored = docs.select(
        "doc_id", fold.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )
