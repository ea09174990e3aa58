"""Small test corpora. All texts, insults, addresses and numbers are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

VOCABULARY = """
the of and to a in that is was for on with as by at from this have not are but they which one all were we when there
can been has more if will would about up out into than them only other time new some could these two may then first
any now such like our over even most made after also did many before must through back years where much your way
well down should because each just those people how too little state good very make world still own see work long
here between both life being under never day same another know while last might great old year off come since
against came right used take three river garden letter morning village harbour window teacher market winter summer
mountain
""".split()
INSULTS = ("idiot", "stupid", "moron", "loser", "worthless")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "Ünïcödé 😀 文字 e\u0301 \u00a0İß\u2028",
    "\x00",
    "<|endoftext|>",
    "a" * 5_000,
]
INVALID_VECTORS = [
    None,
    [1, None],
    [float("nan"), 1],
    [1, float("inf")],
    [float("-inf")],
]


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate random sentences from common words."""
    words = rng.choices(
        VOCABULARY, [1 / (rank + 5) for rank in range(len(VOCABULARY))], k=num_words
    )
    sentences = [
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def insert_words(rng: Random, text: str, extra_words: list[str]) -> str:
    """Insert `extra_words` into the text at random positions."""
    words = text.split(" ")
    for word in extra_words:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame. IDs default to a sequence starting at 0."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by doc_id."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def embeddings(
    spark: SparkSession, vectors: list[list | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build an embeddings DataFrame. IDs default to a sequence starting at 0."""
    float_vectors = [
        vector and [None if value is None else float(value) for value in vector]
        for vector in vectors
    ]
    rows = list(
        zip(range(len(vectors)) if ids is None else ids, float_vectors, strict=True)
    )
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
