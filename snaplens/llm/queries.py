"""Predefined corpus queries. Each takes a SparkSession and an input directory and processes the full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplens.llm.byte_bpe import ByteBpe
from snaplens.llm.embedding_dedup import cluster_embeddings
from snaplens.llm.filter_audit import audit_filters
from snaplens.llm.jaccard_join import cluster_near_duplicates
from snaplens.llm.kneser_ney import fit_kneser_ney, score_perplexity
from snaplens.llm.labelled import in_fold
from snaplens.llm.neighbours import nearest_neighbours
from snaplens.llm.packing import pack_documents
from snaplens.llm.pii import find_pii, fit_tagger_to_patterns
from snaplens.llm.pii_patterns import PII_KINDS
from snaplens.llm.quality import QualityModel, fit_quality_model, score_quality
from snaplens.llm.tables import read_table, repartition_for_parallelism
from snaplens.llm.text_filters import compute_quality_flags
from snaplens.llm.tokenizing import WordTokenizer
from snaplens.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from snaplens.llm.url_filter import UrlRule, filter_urls
from snaplens.llm.vectors import is_finite
from snaplens.llm.whitening import fit_whitening, identity_error, whiten
from snaplens.llm.word_cache import resolve_tokenizer_path
from snaplens.operators.lookup import LookupTable
from snaplens.sources.scratch import Scratch, as_table

# Holdout split for each model, as (number of folds, held-out fold).
TOXICITY_HOLDOUT = (5, 0)
QUALITY_HOLDOUT = (4, 2)
LANGUAGE_HOLDOUT = (10, 0)

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Maps each audited filter's letter code to its flag column.
AUDITED_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_symbols",
    "E": "is_copy",
}


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents and labels in `data_dir`, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(*TOXICITY_HOLDOUT))
    return fit_toxicity_model(_load_documents(spark, data_dir), labels)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the documents and labels in `data_dir`, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(*QUALITY_HOLDOUT))
    return fit_quality_model(_load_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    scored = score_toxicity(
        _load_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(*TOXICITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag whether its label was held out of training."""
    scored = score_quality(
        _load_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return cluster_near_duplicates(
        _load_documents(spark, data_dir), width=4, similarity=0.85
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose ID is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated PII span counts by kind, a hash of those spans, and all spans as a string."""

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = _load_documents(spark, data_dir)
    return find_pii(docs, fit_tagger_to_patterns(docs)).select(
        "doc_id",
        *[
            F.expr(
                f"bigint(size(filter(spans, s -> s.is_base AND s.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_KINDS
        ],
        F.sha2(
            serialise_spans(F.filter("spans", lambda span: span.is_base)), 256
        ).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its token IDs and decoded bytes."""
    tokenizer = ByteBpe.from_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return tokenizer.round_trip(_load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fitted on the 90% training split."""
    docs = _load_documents(spark, data_dir).withColumn(
        "held_out", in_fold(*LANGUAGE_HOLDOUT)
    )
    model = fit_kneser_ney(docs.where("NOT held_out"))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_perplexity(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to host reputation."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def checked_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and add a CRC-32 checksum of each segment's token IDs."""
    segments = pack_documents(
        docs,
        WordTokenizer.from_file(
            resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
        ),
    )
    return segments.select(
        *segments.columns[:3], F.crc32("ids").alias("ids_crc32"), *segments.columns[3:]
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return checked_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened components of each finite embedding, after flooring it to multiples of 1/256.

    The whitening model is fitted on the n distinct quantised vectors. `deviation` is the exact squared distance from
    their mean, multiplied by n squared, or null on bigint overflow.
    """
    finite = read_table(spark, data_dir, "embeddings").where(is_finite())
    quantised = finite.selectExpr(
        "vec_id",
        "transform(embedding, entry -> floor(256 * double(entry))) AS embedding",
    )
    with Scratch():
        distinct = as_table(quantised.select("embedding").distinct())
        model = fit_whitening(distinct, components=4)
        error = identity_error(distinct, model)
        dim_sums = sorted(
            distinct.select(F.posexplode("embedding"))
            .groupBy("pos")
            .agg(F.try_sum("col"))
            .collect()
        )

    n = F.lit(model.count).cast("bigint")
    zero = F.lit(0).cast("bigint")
    scaled_diffs = F.zip_with(
        "embedding",
        F.lit([dim_sum for _, dim_sum in dim_sums]).cast("array<bigint>"),
        lambda x, dim_sum: F.try_subtract(
            F.try_multiply(n, F.coalesce(x, zero)), dim_sum
        ),
    )
    deviation = F.aggregate(
        scaled_diffs, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    whitened = whiten(quantised.withColumn("deviation", deviation), model)
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        F.expr("pos + 1 AS component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(error).alias("identity_error"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree, cluster and keep flag, linking pairs with a cosine similarity of at least 0.9."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def filter_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-source removal counts for each step of every permutation of `AUDITED_FILTERS`."""
    docs = repartition_for_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    with Scratch() as scratch:
        label_lookup = LookupTable.of(
            labels.agg(
                F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
            )
        )
        audit = audit_filters(
            label_lookup.attach(compute_quality_flags(docs), ["doc_id"], "left"),
            {
                filter_code: F.col(flag_name)
                for filter_code, flag_name in AUDITED_FILTERS.items()
            },
            part=F.coalesce("source", F.lit("")),
            watched={"good": F.col("good"), "toxic": F.col("toxic")},
        )
        return audit._replace(edges=scratch.keep(audit.edges)).steps(separator="")
