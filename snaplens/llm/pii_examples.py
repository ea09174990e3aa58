"""Training data for the PII tagger: short excerpts of labelled texts, augmented with synthetic values.

A corpus contains few formats of each PII kind, and few numbers that merely resemble PII. Some excerpts therefore get a
synthetic value in a format the patterns miss, and some a hard negative, so the tagger generalizes beyond the patterns.
"""

import heapq
import re
import string
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from operator import attrgetter
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.llm.batches import iter_chunks, whole_text
from snaplens.llm.pii_patterns import PII_KINDS
from snaplens.llm.tagger import Span
from snaplens.llm.tagger_training import Example
from snaplens.sources.scratch import Scratch, as_table

Labeller = Callable[[pa.Array], pa.Array]

# Templates for each PII kind and for hard negatives. Placeholders: # is a digit, <b> a number up to 255, <n> a name,
# <t> a top-level domain, <h> a hex string, <k> an uppercase key, <x> any printable characters, <y> a year,
# and <s>, <m> and <l> are short, medium and long digit strings.
PII_TEMPLATES = {
    "email": (
        "<n>@<n>.<t>",
        "<n>.<n>@<n>.<n>.<t>",
        "<n>_<n>##@<n>-<n>.<t>",
        "<n>+<n>@<n>#.<t>",
        "<n>[at]<n>[dot]<t>",
        "<n>(at)<n>.<t>",
        "<n> [at] <n> [dot] <t>",
    ),
    "ip": ("<b>.<b>.<b>.<b>", "<b>[.]<b>[.]<b>[.]<b>"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## # ## ## ## ##",
        "+#-###-###-####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
}
NON_PII_TEMPLATES = (
    *(
        "#",
        "<b>",
        "####",
        "######",
        "(####)",
        "####-####",
        "<b>-<b>",
        "<b> <b>",
        "+<b>",
        "<b>%",
        "$#,###.##",
    ),
    *(
        "#.#",
        "#.#.",
        "#.##.#",
        "<b>.##",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
    ),
    *(
        "@<n>",
        "<n>.<t>",
        "www.<n>.<t>",
        "https://<n>.<t>/####",
        "<n>-<n>",
        "<n>.<n>",
        "[<n>]",
        "(<n>)",
        "at <n>",
    ),
    *("<h>", "<h>", '"<h>"', "<n>=<h>", "<k>", "<x>", "<x>"),
)
# Non-PII numbers of similar length to PII: decimals, amounts, timestamps, versions, lists and catalogue numbers.
LONG_NON_PII_TEMPLATES = (
    *(
        "<s>.<l>",
        "<s>.<l>",
        "-<s>.<l>",
        "<s>.<m>e-##",
        "<s>.<m>, -<s>.<m>",
        "<s>,###,###,###",
        "<s> ### ### ###",
    ),
    *(
        "<m>####",
        "<y>-##-## ##:##:##",
        "<y>-##-##T##:##:##+##:##",
        "<y> <y> <y> <y>",
        "<y> <y> <y> <y> <y>",
        "<y> <y>",
    ),
    *(
        "<s>.#.<m>.<m>",
        "<s>.#.<m>.<s>",
        "<s>.<s>.<s>.<m>",
        "#.<s>.#-<m>",
        "# # # # # # # #",
        "<s> <s> <s> <s> <s>",
    ),
    *("97#-#-<s>-<m>-#", "#-<s>-<m>-#", "<y>-<m>#", "##.####/<m>.<m>", "<k>-<y>-<m>"),
)
_DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")

# Maximum characters of context on each side of the span or position an excerpt is built around.
_CONTEXT_CHARS = 24
# Long spans are truncated to this many characters from each end, to keep examples similar in length.
_SPAN_ENDS = 40
_DIGITS_PATTERN = re.compile("[0-9]+")
_NUM_POOLS = 3
_EXCERPTS_ARROW_SCHEMA = pa.schema(
    {"pool": pa.int32(), "text": pa.string(), "spans": pa.list_(pa.list_(pa.int32()))}
)


def sample_excerpts(
    docs: DataFrame, max_excerpts: int, label: Labeller | None = None
) -> list[list[Example]]:
    """Sample three equally capped pools of distinct excerpts from (text, spans) rows: around spans, numbers, and anywhere.

    Every span and number in every text is a candidate, and the excerpts with the smallest hashes are kept. Spans are
    structs of kind, start and end. Unknown kinds and out-of-bounds spans are ignored; if spans overlap, the first is
    kept. Null texts and null spans are treated as empty. If `label` is given, it computes the spans from the texts.
    """
    per_pool = max_excerpts // _NUM_POOLS
    input_df = docs.select(
        whole_text("text").alias("text"), *([] if label else ["spans"])
    )
    sampled_df = input_df.mapInArrow(
        partial(_sample_partition, per_pool, label),
        "pool int, text string, spans array<array<int>>",
    )
    with Scratch():
        deduplicated_df = as_table(
            sampled_df.groupBy("pool", "text").agg(F.min("spans").alias("spans"))
        )
        sort_keys = F.crc32(F.col("text").cast("binary")), "text"
        pools = [
            deduplicated_df.where(f"pool = {pool}")
            .orderBy(*sort_keys)
            .limit(per_pool)
            .collect()
            for pool in range(_NUM_POOLS)
        ]
    return [
        [Example(row.text, [Span(*span) for span in row.spans]) for row in pool]
        for pool in pools
    ]


def _sample_partition(
    per_pool: int, label: Labeller | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's `per_pool` lowest-hash excerpts for each pool."""
    pools: list[dict[tuple[int, str], list[Span]]] = [{} for _ in range(_NUM_POOLS)]
    for chunk in iter_chunks(batches):
        for row in (
            chunk.append_column("spans", label(chunk["text"])) if label else chunk
        ).to_pylist():
            for pool_index, (text, spans) in _iter_excerpts(
                row["text"], _normalise_spans(row["spans"] or [], len(row["text"]))
            ):
                sort_key = zlib.crc32(text.encode()), text
                pools[pool_index][sort_key] = min(
                    spans, pools[pool_index].get(sort_key, spans)
                )
        pools = [dict(heapq.nsmallest(per_pool, pool.items())) for pool in pools]
    sampled_rows = [
        (pool_index, text, spans)
        for pool_index, pool in enumerate(pools)
        for (_, text), spans in pool.items()
    ]
    yield pa.RecordBatch.from_struct_array(
        pa.array(sampled_rows, pa.struct(_EXCERPTS_ARROW_SCHEMA))
    )


def _normalise_spans(labels: list[dict], text_length: int) -> list[Span]:
    raw_spans = [
        (label["start"], label["end"], label["kind"])
        for label in labels
        if label and label["kind"] in PII_KINDS
    ]
    spans = []
    for start, end, kind in sorted(
        (span for span in raw_spans if None not in span),
        key=lambda span: (span[0], -span[1]),
    ):
        if (spans[-1].end if spans else 0) <= start < end <= text_length:
            spans.append(Span(PII_KINDS.index(kind), start, end))
    return spans


def _iter_excerpts(text: str, spans: list[Span]) -> Iterator[tuple[int, Example]]:
    for span in spans:
        yield 0, _extract_excerpt(text, spans, span.start, span.end)
    for match in (
        _DIGITS_PATTERN.finditer(text)
        if any(digit in text for digit in string.digits)
        else ()
    ):
        yield 1, _extract_excerpt(text, spans, match.start(), match.start())
    position = zlib.crc32(text.encode()) % (len(text) + 1)
    yield 2, _extract_excerpt(text, spans, position, position)


def _extract_excerpt(text: str, spans: list[Span], start: int, end: int) -> Example:
    """Extract `text[start:end]` with its context, extended so that no span is split."""
    cursor = max(start - _CONTEXT_CHARS, 0)
    stop = end + _CONTEXT_CHARS
    lo = bisect_right(spans, cursor, key=attrgetter("end"))
    hi = bisect_left(spans, stop, key=attrgetter("start"))
    excerpt, excerpt_spans = "", []
    for span in spans[lo:hi]:
        value = text[span.start : span.end]
        value = value[:_SPAN_ENDS] + value[_SPAN_ENDS:][-_SPAN_ENDS:]
        excerpt += text[cursor : span.start] + value
        excerpt_spans.append(Span(span.kind, len(excerpt) - len(value), len(excerpt)))
        cursor = span.end
    return Example(excerpt + text[cursor:stop], excerpt_spans)


def generate_examples(pools: list[list[Example]], seed: int) -> Iterator[Example]:
    """Yield examples indefinitely, sampling the pools uniformly. Most without a span get one or two synthetic values."""
    rng = Random(seed)
    pools = [pool for pool in pools if pool] or [[Example("", [])]]
    while True:
        example = rng.choice(rng.choice(pools))
        if not example.spans and rng.random() < 0.3:
            example = Example(_fill_template("<n> <n>, <n> <n>. <n>", rng), [])
        for _ in range(rng.choice((0, 0, 0, 1) if example.spans else (0, 1, 1, 2))):
            example = _insert_synthetic_value(example, rng)
        yield example


def _insert_synthetic_value(example: Example, rng: Random) -> Example:
    """Insert a synthetic value between words or at an end, then trim trailing text after all spans to limit growth."""
    text, spans = example
    boundaries = [0, *(match.end() for match in re.finditer(r"\s", text))]
    position = rng.choice(
        [
            boundary
            for boundary in boundaries
            if not any(span.start < boundary < span.end for span in spans)
        ]
    )
    kind = rng.choice(PII_KINDS) if rng.random() < 0.45 else None
    value = _fill_template(
        rng.choice(
            PII_TEMPLATES.get(kind)
            or rng.choice((NON_PII_TEMPLATES, LONG_NON_PII_TEMPLATES))
        ),
        rng,
    )
    inserted = value + rng.choice((" ", " ", " ", " ", "\n", ", ", ". ", "! ", "; "))

    shift = len(inserted)
    spans = [
        (
            span
            if span.start < position
            else Span(span.kind, span.start + shift, span.end + shift)
        )
        for span in spans
    ]
    if kind:
        spans.append(Span(PII_KINDS.index(kind), position, position + len(value)))
    stop = max(
        len(text) + _CONTEXT_CHARS // 2,
        position + len(value),
        *[span.end for span in spans],
    )
    return Example((text[:position] + inserted + text[position:])[:stop], spans)


def _fill_template(template: str, rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    # Real-world numbers skew towards small digits, and such a card number must not be mistaken for a list of years.
    digits = rng.choice((string.digits, string.digits, "00111122234"))
    generators = {
        "#": lambda: rng.choice(digits),
        "<b>": lambda: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
        "<n>": lambda: rng.choice((str.lower, str.lower, str.title))(
            random_string(string.ascii_lowercase, 2, 8)
        ),
        "<t>": lambda: rng.choice(_DOMAIN_SUFFIXES),
        "<h>": lambda: random_string("0123456789abcdef", 8, 40),
        "<k>": lambda: random_string(string.ascii_uppercase + string.digits, 6, 20),
        "<x>": lambda: random_string(string.printable + "é", 1, 12),
        "<y>": lambda: str(rng.randrange(1970, 2040)),
        "<s>": lambda: random_string(string.digits, 1, 3),
        "<m>": lambda: random_string(string.digits, 4, 6),
        "<l>": lambda: random_string(string.digits, 7, 18),
    }
    return re.sub("#|<.>", lambda match: generators[match[0]](), template)
