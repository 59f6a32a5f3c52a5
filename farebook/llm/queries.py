"""Corpus jobs that each apply one operator to a table in a data directory and report the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm import warc
from farebook.llm.credentials import STRONG_KINDS, scan_secrets
from farebook.llm.decontamination import find_contamination
from farebook.llm.encoding import read_tokenizer
from farebook.llm.language_id import fit_language_model, identify_languages
from farebook.llm.packing import explode_pieces, pack_sequences, pad_sequences
from farebook.llm.simhash import near_duplicate_groups
from farebook.llm.token_counts import count_tokens
from farebook.llm.token_store import read_tokens, write_tokens
from farebook.llm.top_k import quantize, top_inner_products
from farebook.sources.scratch import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_copy
    FROM pages
), records AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < last_copy AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN last_copy END AS refers_to, true AS is_intact
FROM records
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([xy[1] * xy[2] FOR xy IN list_zip(query.vector, other.vector)]), 0)
               AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, CAST(score AS BIGINT) AS score
FROM scores QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    captures = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("capture_id"), "url", F.col("html").alias("body")
    )
    chunks = warc.chunk_records(warc.build_capture_records(captures))
    archives = warc.write_archives(chunks, folder or scratch_path(spark, "archives"))
    return warc.describe_captures(warc.read_chunks(archives)).select(
        F.col("capture_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long"),
        "is_intact",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = 512
) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those over the context ``limit``."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), read_tokenizer(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item id and containment score."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select("doc_id", "item_id", "containment")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on an 80% training split and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    held_out = F.coalesce(fold == 0, F.lit(True))
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token ids, and return each document's offset and checksum."""
    folder = folder or scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_tokens(docs, folder, read_tokenizer(WORD_TOKENIZER), end_id=2)
    tokens_df = read_tokens(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document, along with their linked credential parts."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each ``vec_id`` divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k).drop(
        "share_read"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each document piece."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return the ``packed_documents`` columns plus each piece's token ``ids``."""
    sequences = pack_sequences(docs, read_tokenizer(BYTE_TOKENIZER), end_id=1)
    pieces = explode_pieces(pad_sequences(sequences, pad_id=1))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "sequence_length",
        "ids",
    )
