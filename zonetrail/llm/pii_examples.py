"""Samples and augments snippets of labelled text as training data for the PII tagger."""

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.llm.tagger import Snippet
from zonetrail.llm.texts import pieces
from zonetrail.sources.scratch import materialise

CONTEXT_CHARS = 40

# Templates for alternative formats of each PII kind, and for negative examples. Placeholders:
# "#" is a digit, "%" a number up to 255, and "~" a few letters.
PII_TEMPLATES = {
    "email": [
        "~@~.~",
        "~.~@~.~",
        "~_~##@~-~.~",
        "~ [at] ~ [dot] ~",
        "~.~(at)~.~",
        "~[at]~.~",
    ],
    "ip": ["%.%.%.%", "%[.]%[.]%[.]%"],
    "card": ["#### #### #### ####", "####-####-####-####", "####.####.####.####"],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
        "+###########",
    ],
}
NON_PII_TEMPLATES = [
    *(
        "#",
        "%",
        "####",
        "#####",
        "######",
        "########",
        "(####)",
        "[%]",
        "+%",
        "####-####",
        "% %",
    ),
    *(
        "####-##-##",
        "##.##.####",
        "##/##/####",
        "##:##",
        "$%.##",
        "%,###,###",
        "#.#",
        "#.%.#",
    ),
    *("~%", "@~", "~.~", "www.~.~", "(~)", "[~]", "~-~", "~_~", "###-#-##-######-#"),
]

_MAX_SPAN_CHARS = 200
_PLAIN, _LOOKALIKE = "(plain)", "(lookalike)"
_PII_CANDIDATE_PATTERN = re.compile(r"[0-9@]")
_SNIPPETS_SCHEMA = "stratum string, parts array<struct<text: string, kind: string>>"
_PARTS_ARROW_TYPE = pa.list_(pa.struct([("text", pa.string()), ("kind", pa.string())]))


def sample_snippets(
    labelled: DataFrame, kinds: Sequence[str], limit: int
) -> list[list[Snippet]]:
    """Sample up to ``limit`` snippets per stratum: each PII kind, hard negatives and plain text.

    Candidates come from all texts, and those with the lowest hashes are collected to the driver.
    """
    target_spans = F.filter("spans", lambda span: span["kind"].isin(*kinds))
    candidates = labelled.select("text", target_spans.alias("spans")).filter(
        "text != ''"
    )
    candidates = materialise(
        candidates.mapInArrow(_extract_snippet_batches, _SNIPPETS_SCHEMA)
    )
    strata = (
        candidates.filter(F.col("stratum") == name)
        for name in (*kinds, _LOOKALIKE, _PLAIN)
    )
    samples = (stratum.orderBy(F.xxhash64("parts")).take(limit) for stratum in strata)
    return [
        [list(map(tuple, row["parts"])) for row in rows] for rows in samples if rows
    ]


def draw_varied(
    strata: list[list[Snippet]], kinds: Sequence[str], random: Random
) -> Snippet:
    """Sample a snippet from any stratum, randomly replacing spans and inserting synthetic ones."""
    insertions = [
        (kind, PII_TEMPLATES[kind]) for kind in kinds if kind in PII_TEMPLATES
    ]
    insertions += [(None, NON_PII_TEMPLATES)] * (len(insertions) + 1)
    augmented = []
    for text, kind in random.choice(random.choice(strata)):
        if kind in PII_TEMPLATES and random.random() < 0.5:
            text = _fill_template(random.choice(PII_TEMPLATES[kind]), random)
        elif kind is None and " " in text and random.random() < 0.7:
            insert_pos = random.choice(
                [pos for pos, char in enumerate(text) if char == " "]
            )
            inserted_kind, templates = random.choice(insertions)
            augmented += [(text[:insert_pos] + random.choice("    \n("), None)]
            augmented += [
                (_fill_template(random.choice(templates), random), inserted_kind)
            ]
            text = random.choice(["", "", "", ".", ",", ")", "\n"]) + text[insert_pos:]
        augmented.append((text, kind))
    return augmented


def _fill_template(template: str, random: Random) -> str:
    generators = {
        "#": lambda: random.choice(string.digits),
        "%": lambda: str(random.randrange(random.choice((10, 256, 256)))),
        "~": lambda: "".join(
            random.choices(string.ascii_lowercase, k=random.randint(2, 8))
        ),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _extract_snippet_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            rows = zip(*batch[chunk].to_pydict().values())
            strata, parts = zip(
                *(snippet for row in rows for snippet in _extract_snippets(*row))
            )
            yield pa.record_batch(
                {"stratum": strata, "parts": pa.array(parts, _PARTS_ARROW_TYPE)}
            )


def _extract_snippets(
    text: str, spans: list[dict] | None
) -> Iterator[tuple[str, Snippet]]:
    """Yield snippets around each span, the first unlabelled digit or "@", and the midpoint."""
    bounds, kinds = [0], [None]
    for start, end, kind in sorted(
        (s["start"], s["end"], s["kind"]) for s in spans or []
    ):
        if bounds[-1] <= start < end <= len(text):
            bounds += [start, end]
            kinds += [kind, None]
    bounds.append(len(text))

    def build_snippet(start: int, end: int) -> Snippet:
        start, end = max(start - CONTEXT_CHARS, 0), min(end + CONTEXT_CHARS, len(text))
        parts = range(bisect_right(bounds, start) - 1, bisect_left(bounds, end))
        return [
            (text[max(bounds[i], start) : min(bounds[i + 1], end)], kinds[i])
            for i in parts
        ]

    for start, end, kind in zip(bounds[1::2], bounds[2::2], kinds[1::2]):
        yield kind, build_snippet(start, min(end, start + _MAX_SPAN_CHARS))
    negatives = (
        _PII_CANDIDATE_PATTERN.search(text, *gap)
        for gap in zip(bounds[::2], bounds[1::2])
    )
    if negative := next(filter(None, negatives), None):
        yield _LOOKALIKE, build_snippet(
            negative.start(), negative.start() + CONTEXT_CHARS
        )
    yield _PLAIN, build_snippet(len(text) // 2, len(text) // 2)
